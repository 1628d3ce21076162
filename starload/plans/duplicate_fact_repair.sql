-- Counts and totals per month, with and without repeated facts.
SELECT coalesce(strftime(date_sales, '%Y-%m'), 'none') AS ref_month,
    count(*) AS rows_before, count(*) FILTER (copy_no = 1) AS rows_after,
    coalesce(sum(value) FILTER (isfinite(value)), 0) AS value_before,
    coalesce(sum(value) FILTER (isfinite(value) AND copy_no = 1), 0) AS value_after,
    max(copy_no) > 1 AS repaired
FROM (
    SELECT *, row_number() OVER (PARTITION BY date_sales, id_province, id_seasonal, id_naics, value) AS copy_no
    FROM fact_sales
)
GROUP BY ALL
