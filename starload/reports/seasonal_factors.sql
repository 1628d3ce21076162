-- Unadjusted over adjusted sales per industry and month of the year.
SELECT id_naics, month(sales_month)::INT AS month_of_year, count(*) AS n_pairs,
    sum(unadjusted) AS unadjusted_value, sum(adjusted) AS adjusted_value,
    CASE WHEN sum(adjusted) > 0 THEN sum(unadjusted) / sum(adjusted) END AS seasonal_factor
FROM pairs GROUP BY ALL
