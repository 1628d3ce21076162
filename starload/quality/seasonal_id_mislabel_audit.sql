-- Which variant the stored figures of each month and id really match.
WITH stored AS (SELECT DISTINCT sales_month, id_province, id_seasonal, id_naics, value AS amount FROM usable),
matches AS (
    SELECT sales_month, id_seasonal, variant, count(*) AS n
    FROM stored JOIN source_facts USING (sales_month, id_province, id_naics, amount)
    GROUP BY ALL
)
SELECT *, best_matches > stored_matches AS mislabelled
FROM (
    SELECT sales_month, id_seasonal, n_facts, name AS stored_name,
        coalesce(max(n) FILTER (variant = name), 0) AS stored_matches,
        first(variant ORDER BY n DESC, variant) AS best_variant, max(n) AS best_matches
    FROM matches
    JOIN (SELECT sales_month, id_seasonal, count(*) AS n_facts FROM stored GROUP BY ALL)
        USING (sales_month, id_seasonal)
    LEFT JOIN dim_seasonal_adjustment ON id = id_seasonal
    GROUP BY sales_month, id_seasonal, n_facts, name
)
