-- Every series with its absent months interpolated.
WITH calendar AS (
    SELECT id_province, id_seasonal, id_naics,
        unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE AS sales_month
    FROM points GROUP BY id_province, id_seasonal, id_naics
)
SELECT c.*,
    CASE WHEN b.sales_month = a.sales_month THEN b.value
        ELSE b.value + (a.value - b.value) * date_diff('month', b.sales_month, c.sales_month)
            / date_diff('month', b.sales_month, a.sales_month) END AS value,
    b.sales_month <> a.sales_month AS filled
FROM calendar c
ASOF JOIN points b ON b.id_province = c.id_province AND b.id_seasonal = c.id_seasonal
    AND b.id_naics = c.id_naics AND c.sales_month >= b.sales_month
ASOF JOIN points a ON a.id_province = c.id_province AND a.id_seasonal = c.id_seasonal
    AND a.id_naics = c.id_naics AND c.sales_month <= a.sales_month
