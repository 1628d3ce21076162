-- Each parent point against the sum of its children.
WITH children AS (
    SELECT sales_month, id_province, id_seasonal, a.id_naics, a.value AS parent_value, c.value
    FROM points c JOIN points a USING (sales_month, id_province, id_seasonal)
    WHERE a.id_naics NOT IN ('', c.id_naics) AND starts_with(c.id_naics, a.id_naics)
    QUALIFY row_number() OVER (
        PARTITION BY sales_month, id_province, id_seasonal, c.id_naics ORDER BY length(a.id_naics) DESC) = 1
)
SELECT *, CASE WHEN abs(parent_value - children_value) <= n_children THEN 'ok'
    WHEN children_value < parent_value THEN 'short' ELSE 'over' END AS verdict
FROM (SELECT * EXCLUDE (value), count(*) AS n_children, sum(value) AS children_value FROM children GROUP BY ALL)
