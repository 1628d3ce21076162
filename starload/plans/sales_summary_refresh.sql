-- The summary, computed afresh from stored and pending facts.
SELECT sales_month, id_province, variant, left(id_naics, 3) AS sector,
    count(*) AS n_facts, sum(value) AS total_value, count(file_name) AS n_new_facts
FROM (
    SELECT sales_month, id_province, variant, id_naics, value, NULL AS file_name FROM named
    UNION ALL
    SELECT sales_month, id_province, variant, id_naics, amount, file_name FROM pending_facts
)
GROUP BY ALL
