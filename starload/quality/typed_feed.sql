-- Each complete landed row with what is read from its text.
SELECT file_name, line_no, sales_month, id_province, variant, id_naics, geo AS province, label AS industry, amount,
    CASE WHEN id_naics IS NULL THEN 'no code' WHEN sales_month IS NULL THEN 'bad month'
        WHEN id_province IS NULL THEN 'bad province key' WHEN amount IS NULL THEN 'bad amount' END AS problem
FROM landed WHERE complete
