-- Every fact, under the stored id of the variant that its month and id match best, if that beats their own.
WITH stored AS (SELECT DISTINCT sales_month, id_province, id_seasonal, id_naics, value AS amount FROM usable),
matches AS (
    SELECT sales_month, id_seasonal AS old_id, variant, count(*) AS n
    FROM stored JOIN source_facts USING (sales_month, id_province, id_naics, amount)
    GROUP BY ALL
),
relabelled AS (
    SELECT sales_month, old_id, first(variant ORDER BY n DESC, variant) AS best
    FROM matches LEFT JOIN dim_seasonal_adjustment ON id = old_id
    GROUP BY sales_month, old_id
    HAVING max(n) > coalesce(max(n) FILTER (variant = name), 0)
)
SELECT date_sales, id_province, coalesce(v.id_seasonal, f.id_seasonal) AS id_seasonal, id_naics, value
FROM fact_sales f
LEFT JOIN relabelled ON sales_month = date_trunc('month', date_sales) AND old_id = f.id_seasonal
LEFT JOIN variant_ids v ON variant = best
