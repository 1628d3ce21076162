-- Growth over one month and over one year.
SELECT p.*, m.value AS previous_month_value, y.value AS previous_year_value,
    CASE WHEN m.value > 0 THEN (p.value - m.value) / m.value END AS month_growth,
    CASE WHEN y.value > 0 THEN (p.value - y.value) / y.value END AS year_growth
FROM points p
LEFT JOIN (SELECT * REPLACE ((sales_month + INTERVAL 1 MONTH)::DATE AS sales_month) FROM points) m
    USING (id_province, id_seasonal, id_naics, sales_month)
LEFT JOIN (SELECT * REPLACE ((sales_month + INTERVAL 1 YEAR)::DATE AS sales_month) FROM points) y
    USING (id_province, id_seasonal, id_naics, sales_month)
