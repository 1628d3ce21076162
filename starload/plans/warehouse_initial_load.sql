-- The star built from the accepted source rows. Variants are numbered by name.
WITH accepted AS (
    SELECT * FROM source JOIN located USING (geo)
    WHERE observed AND length(geo) <= 50 AND length(latitude) <= 20 AND length(longitude) <= 20
        AND length(variant) <= 50 AND length(id_naics) <= 10 AND length(label) <= 100
)
SELECT DISTINCT sales_month AS date_sales, id_province, first(geo) OVER place AS province,
    first(latitude) OVER place AS latitude, first(longitude) OVER place AS longitude,
    dense_rank() OVER (ORDER BY variant) AS id_seasonal, variant, id_naics,
    first(label) OVER (PARTITION BY id_naics ORDER BY sales_month, label) AS industry, amount AS value
FROM accepted
WINDOW place AS (PARTITION BY id_province ORDER BY sales_month, geo)
