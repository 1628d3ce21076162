-- The share of cells without a figure.
WITH cells AS (
    SELECT sales_month, id_province, variant, id_naics, count(amount) = 0 AS withheld
    FROM source, markers
    WHERE sales_month IS NOT NULL AND id_province IS NOT NULL AND id_naics IS NOT NULL
        AND NOT list_contains(missing, geo) AND NOT list_contains(missing, variant)
    GROUP BY ALL
)
SELECT year(sales_month)::INT AS sales_year, id_province, variant, left(id_naics, 3) AS sector,
    count(*) AS n_cells, count(*) FILTER (withheld) AS n_withheld,
    count(*) FILTER (withheld) / count(*) AS withheld_rate,
    count(DISTINCT id_naics) - count(DISTINCT id_naics) FILTER (NOT withheld) AS n_dark_industries
FROM cells GROUP BY ALL
