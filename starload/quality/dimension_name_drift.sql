-- Names in the source that differ from the stored ones.
WITH dated AS (SELECT * FROM source WHERE complete AND sales_month IS NOT NULL)
SELECT dimension, member_id, feed_name, stored_name,
    count(*) AS n_rows, min(sales_month) AS first_month, max(sales_month) AS last_month
FROM (
    SELECT 'province' AS dimension, id_province::VARCHAR AS member_id,
        geo AS feed_name, province AS stored_name, sales_month
    FROM dated JOIN provinces USING (id_province)
    UNION ALL
    SELECT 'naics', id_naics, label, industry, sales_month FROM dated JOIN industries USING (id_naics)
)
WHERE feed_name IS DISTINCT FROM stored_name
GROUP BY ALL
