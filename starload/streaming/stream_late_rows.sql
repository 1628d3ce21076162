-- Observations of another month than their file's.
SELECT file_name, line_no, sales_month, id_province, variant, id_naics, amount AS value,
    date_diff('month', sales_month, try_cast(left(file_name, 7) || '-01' AS DATE))::INT AS months_late,
    EXISTS (FROM dim_file_log WHERE date_sales = ref_date) AS month_logged
FROM landed
WHERE observed AND ref_date <> left(file_name, 7)
    AND regexp_full_match(left(file_name, 7), '[1-9][0-9]{3}-(0[1-9]|1[0-2])')
