-- The files still to load.
SELECT file_name, row_number() OVER (ORDER BY file_no) AS queue_position, modified_at,
    left(file_name, 7) AS period,
    (SELECT count(*) FROM landing_rows r WHERE r.file_name = f.file_name) AS n_rows,
    EXISTS (FROM pending_files e WHERE e.file_no < f.file_no
        AND left(e.file_name, 7) > left(f.file_name, 7)) AS out_of_order,
    EXISTS (FROM dim_file_log WHERE date_sales = left(f.file_name, 7)) AS period_logged
FROM pending_files f
