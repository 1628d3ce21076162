-- The stored log, and a row for each pending file.
SELECT * FROM dim_file_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dim_file_log) + row_number() OVER (ORDER BY file_no),
    left(file_name, 7), file_name, TIMESTAMP '2025-03-01 00:00:00', 'Processed'
FROM pending_files WHERE length(file_name) <= 100
