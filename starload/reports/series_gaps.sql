-- Runs of absent months.
SELECT id_province, id_seasonal, id_naics,
    (sales_month + INTERVAL 1 MONTH)::DATE AS gap_start,
    (lead(sales_month) OVER in_time - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', sales_month, lead(sales_month) OVER in_time) - 1)::INT AS n_months,
    value AS value_before, lead(value) OVER in_time AS value_after
FROM points
WINDOW in_time AS (PARTITION BY id_province, id_seasonal, id_naics ORDER BY sales_month)
QUALIFY n_months > 0
