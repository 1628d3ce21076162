-- Classical multiplicative decomposition.
WITH trends AS (
    SELECT id_province, id_naics, p.sales_month, p.value,
        CASE WHEN count(*) = 13
            THEN sum(n.value * if(abs(date_diff('month', n.sales_month, p.sales_month)) = 6, 1, 2)) / 24
        END AS trend
    FROM unadjusted_points p JOIN unadjusted_points n USING (id_province, id_naics)
    WHERE abs(date_diff('month', n.sales_month, p.sales_month)) <= 6
    GROUP BY id_province, id_naics, p.sales_month, p.value
),
ratios AS (
    SELECT id_province, id_naics, month(sales_month) AS month_of_year, avg(value / trend) AS ratio
    FROM trends WHERE trend > 0 GROUP BY ALL
),
indexes AS (
    SELECT *, ratio / avg(ratio) OVER series AS seasonal_index FROM ratios
    WINDOW series AS (PARTITION BY id_province, id_naics)
    QUALIFY count(*) OVER series = 12 AND avg(ratio) OVER series > 0
)
SELECT t.*, seasonal_index, CASE WHEN seasonal_index > 0 THEN value / seasonal_index END AS adjusted_value
FROM trends t
LEFT JOIN indexes i
    ON i.id_province = t.id_province AND i.id_naics = t.id_naics AND month_of_year = month(sales_month)
