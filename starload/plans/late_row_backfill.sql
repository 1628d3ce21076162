-- Source facts of logged months for which their series has no usable fact.
SELECT sales_month AS date_sales, id_province, id_seasonal, id_naics, amount AS value
FROM source_facts
JOIN provinces USING (id_province) JOIN industries USING (id_naics) JOIN variant_ids USING (variant)
ANTI JOIN usable USING (sales_month, id_province, id_seasonal, id_naics)
WHERE strftime(sales_month, '%Y-%m') IN (SELECT log.date_sales FROM dim_file_log log)
