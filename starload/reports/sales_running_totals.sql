-- Year-to-date and trailing twelve-month sales.
WITH monthly AS (SELECT id_province, id_seasonal, sector, sales_month, sum(value) AS value FROM usable GROUP BY ALL)
SELECT id_province, id_seasonal, sector, m.sales_month, m.value AS month_value,
    sum(e.value) FILTER (year(e.sales_month) = year(m.sales_month)) AS year_to_date,
    sum(e.value) AS trailing_year, count(*)::INT AS trailing_months
FROM monthly m JOIN monthly e USING (id_province, id_seasonal, sector)
WHERE date_diff('month', e.sales_month, m.sales_month) BETWEEN 0 AND 11
GROUP BY ALL
