-- One current value per cell: the last pending observation, or else the largest stored value.
SELECT sales_month AS date_sales, id_province, variant, id_naics,
    coalesce(amount, previous_value) AS value, previous_value, file_name,
    CASE WHEN previous_value IS NULL THEN 'inserted' WHEN amount <> previous_value THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM (SELECT sales_month, id_province, variant, id_naics, max(value) AS previous_value FROM named GROUP BY ALL)
FULL JOIN (
    SELECT sales_month, id_province, variant, id_naics, amount, file_name FROM pending WHERE observed
    QUALIFY row_number() OVER (
        PARTITION BY sales_month, id_province, variant, id_naics ORDER BY file_no DESC, line_no DESC) = 1
) USING (sales_month, id_province, variant, id_naics)
