-- The unstored members that each pending file offers.
SELECT file_name, dimension, member_id, min(name) AS name, arg_min(latitude, name) AS latitude,
    arg_min(longitude, name) AS longitude, count(*) AS n_rows,
    CASE WHEN count(DISTINCT name) > 1 THEN 'conflicting names' WHEN bool_or(overlong) THEN 'over-long text' END AS fault
FROM (
    SELECT file_name, 'province' AS dimension, id_province::VARCHAR AS member_id, geo AS name, latitude, longitude,
        length(geo) > 50 OR length(latitude) > 20 OR length(longitude) > 20 AS overlong
    FROM pending JOIN located USING (geo) ANTI JOIN provinces USING (id_province) WHERE complete
    UNION ALL
    SELECT file_name, 'naics', id_naics, label, NULL, NULL, length(id_naics) > 10 OR length(label) > 100
    FROM pending ANTI JOIN industries USING (id_naics) WHERE complete
    UNION ALL
    SELECT file_name, 'variant', variant, variant, NULL, NULL, length(variant) > 50
    FROM pending ANTI JOIN variants USING (variant) WHERE complete
)
WHERE member_id IS NOT NULL
GROUP BY file_name, dimension, member_id
