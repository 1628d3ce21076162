-- Keys of pending facts that the dimensions lack.
SELECT file_name, dimension, member_id, count(*) AS n_facts, sum(amount) AS total_value, suppliable
FROM (
    SELECT file_name, 'province' AS dimension, id_province::VARCHAR AS member_id, amount,
        EXISTS (FROM pending r SEMI JOIN located USING (geo)
            WHERE complete AND r.file_name = f.file_name AND r.id_province = f.id_province) AS suppliable
    FROM pending_facts f ANTI JOIN provinces USING (id_province)
    UNION ALL
    SELECT file_name, 'naics', id_naics, amount, length(id_naics) <= 10
    FROM pending_facts ANTI JOIN industries USING (id_naics)
    UNION ALL
    SELECT file_name, 'variant', variant, amount, length(variant) <= 50
    FROM pending_facts ANTI JOIN variants USING (variant)
)
GROUP BY ALL
