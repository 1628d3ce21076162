-- The fact table with each redelivered month taken from its newest file.
WITH restated AS (
    SELECT * FROM pending_facts
    WHERE strftime(sales_month, '%Y-%m') = left(file_name, 7)
        AND left(file_name, 7) IN (SELECT date_sales FROM dim_file_log)
    QUALIFY file_no = max(file_no) OVER (PARTITION BY sales_month)
)
SELECT * FROM fact_sales ANTI JOIN restated ON sales_month = date_trunc('month', date_sales)
UNION ALL
SELECT sales_month, id_province, id_seasonal, id_naics, amount
FROM restated
JOIN provinces USING (id_province) JOIN industries USING (id_naics) JOIN variant_ids USING (variant)
