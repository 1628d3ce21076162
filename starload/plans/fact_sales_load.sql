-- The stored facts, and the pending ones whose keys are all known.
SELECT * FROM fact_sales
UNION ALL
SELECT sales_month, id_province, id_seasonal, id_naics, amount
FROM pending_facts
JOIN provinces USING (id_province) JOIN industries USING (id_naics) JOIN variant_ids USING (variant)
