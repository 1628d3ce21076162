-- Totals per variant at all eight grains.
SELECT grain, id_seasonal, variant,
    if(grain LIKE '%m%', f.sales_month, NULL) AS sales_month,
    if(grain LIKE '%p%', f.id_province, NULL) AS id_province,
    if(grain LIKE '%p%', provinces.province, NULL) AS province,
    if(grain LIKE '%s%', f.sector, NULL) AS sector,
    count(*) AS n_facts, sum(value) AS total_value
FROM usable f
JOIN provinces USING (id_province) JOIN industries USING (id_naics) JOIN variants USING (id_seasonal),
    unnest(['mps', 'mp', 'ms', 'ps', 'm', 'p', 's', 'all']) AS grains(grain)
GROUP BY ALL
