-- Cells with several amounts.
SELECT sales_month, id_province, variant, id_naics, count(DISTINCT amount) AS n_amounts,
    count(*) AS n_rows, min(amount) AS min_value, max(amount) AS max_value
FROM source WHERE observed
GROUP BY ALL HAVING n_amounts > 1
