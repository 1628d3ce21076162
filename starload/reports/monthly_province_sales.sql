-- Unadjusted sales per month and province.
SELECT sales_month, id_province, province, count(*) AS n_facts, sum(value) AS total_value
FROM named JOIN provinces USING (id_province)
WHERE variant = 'Unadjusted'
GROUP BY ALL
