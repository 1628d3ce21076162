-- Monthly totals, gross and net of covered points.
SELECT sales_month, id_province, id_seasonal, count(*) AS n_points, sum(value) AS gross_value,
    count(*) FILTER (on_top) AS n_top_points, sum(value) FILTER (on_top) AS net_value
FROM (
    SELECT *, NOT EXISTS (
        FROM points a
        WHERE a.sales_month = p.sales_month AND a.id_province = p.id_province AND a.id_seasonal = p.id_seasonal
            AND a.id_naics NOT IN ('', p.id_naics) AND starts_with(p.id_naics, a.id_naics)
    ) AS on_top
    FROM points p
)
GROUP BY ALL
