-- Unstored keys with several names in one file.
SELECT file_name, dimension, member_id, count(DISTINCT name) AS n_names,
    min(name) AS first_name, max(name) AS last_name, count(*) AS n_rows
FROM (
    SELECT file_name, 'province' AS dimension, id_province::VARCHAR AS member_id, geo AS name
    FROM pending SEMI JOIN located USING (geo) ANTI JOIN provinces USING (id_province) WHERE complete
    UNION ALL
    SELECT file_name, 'naics', id_naics, label FROM pending ANTI JOIN industries USING (id_naics) WHERE complete
)
WHERE member_id IS NOT NULL
GROUP BY ALL HAVING n_names > 1
