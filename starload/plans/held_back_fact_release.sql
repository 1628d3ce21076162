-- The pending facts with a key that is not stored, and whether the pending files supply all that they lack.
WITH later_provinces AS (
    SELECT id_province FROM provinces
    UNION
    SELECT id_province FROM pending JOIN located USING (geo)
    WHERE complete AND id_province IS NOT NULL
    GROUP BY id_province, file_name
    HAVING count(DISTINCT geo) = 1
        AND max(length(geo)) <= 50 AND max(length(latitude)) <= 20 AND max(length(longitude)) <= 20
),
later_industries AS (
    SELECT id_naics FROM industries
    UNION
    SELECT id_naics FROM pending
    WHERE complete AND length(id_naics) <= 10
    GROUP BY id_naics, file_name
    HAVING count(DISTINCT label) = 1 AND max(length(label)) <= 100
),
held AS (
    SELECT *, CASE
        WHEN id_province NOT IN (FROM later_provinces) THEN 'province'
        WHEN id_naics NOT IN (FROM later_industries) THEN 'naics'
        WHEN id_seasonal IS NULL AND length(variant) > 50 THEN 'variant' END AS lacking
    FROM pending_facts LEFT JOIN variant_ids USING (variant)
    WHERE id_seasonal IS NULL
        OR id_province NOT IN (SELECT id FROM dim_province) OR id_naics NOT IN (SELECT id FROM dim_naics)
)
SELECT file_name, sales_month AS date_sales, id_province, variant, id_naics, amount AS value,
    lacking IS NULL AS released, lacking, (lacking IS NULL)::BIGINT AS n_stored
FROM held
