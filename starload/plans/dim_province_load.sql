-- The stored provinces, and each unseen one from the oldest file with a sound offer.
SELECT *, NULL AS added_from FROM dim_province
UNION ALL
SELECT id_province, min(geo), min(latitude), min(longitude), file_name
FROM pending JOIN located USING (geo) ANTI JOIN dim_province ON id = id_province
WHERE complete AND id_province IS NOT NULL
GROUP BY id_province, file_name, file_no
HAVING count(DISTINCT geo) = 1
    AND max(length(geo)) <= 50 AND max(length(latitude)) <= 20 AND max(length(longitude)) <= 20
QUALIFY file_no = min(file_no) OVER (PARTITION BY id_province)
