-- The stored industries, and each unseen one from the oldest file with a sound offer.
SELECT *, NULL AS added_from FROM dim_naics
UNION ALL
SELECT id_naics, min(label), file_name
FROM pending ANTI JOIN industries USING (id_naics)
WHERE complete AND length(id_naics) <= 10
GROUP BY id_naics, file_name, file_no
HAVING count(DISTINCT label) = 1 AND max(length(label)) <= 100
QUALIFY file_no = min(file_no) OVER (PARTITION BY id_naics)
