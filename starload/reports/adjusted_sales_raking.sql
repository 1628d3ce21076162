-- Ten passes of iterative proportional fitting: odd steps fit the months, even steps the provinces.
WITH RECURSIVE fitted AS (
    SELECT 0 AS step, id_naics, id_province, sales_month, adjusted, adjusted AS raked,
        sum(unadjusted) OVER (PARTITION BY id_naics, year(sales_month), id_province) AS province_target,
        sum(adjusted) OVER (PARTITION BY id_naics, sales_month)
            * sum(unadjusted) OVER whole / sum(adjusted) OVER whole AS month_target
    FROM pairs WHERE unadjusted > 0 AND adjusted > 0
    WINDOW whole AS (PARTITION BY id_naics, year(sales_month))
    UNION ALL
    SELECT step + 1, id_naics, id_province, sales_month, adjusted,
        raked * if(step % 2 = 0,
            month_target / sum(raked) OVER (PARTITION BY id_naics, sales_month),
            province_target / sum(raked) OVER (PARTITION BY id_naics, year(sales_month), id_province)),
        province_target, month_target
    FROM fitted WHERE step < 20
)
SELECT id_naics, id_province, sales_month, adjusted AS adjusted_value, raked AS raked_value
FROM fitted WHERE step = 20
