-- The five largest detailed industries per year, variant and province.
WITH detailed AS (
    SELECT * FROM industries
    WHERE id_naics = '' OR NOT EXISTS (FROM dim_naics WHERE id <> id_naics AND starts_with(id, id_naics))
),
totals AS (
    SELECT sales_year, id_seasonal, id_province, province, id_naics, industry, sum(value) AS total_value
    FROM usable JOIN provinces USING (id_province) JOIN detailed USING (id_naics)
    GROUP BY ALL
)
SELECT sales_year, id_seasonal, id_province,
    row_number() OVER by_sales::INT AS sales_rank, province, id_naics, industry, total_value
FROM totals
WINDOW by_sales AS (PARTITION BY sales_year, id_seasonal, id_province ORDER BY total_value DESC, id_naics)
QUALIFY sales_rank <= 5
