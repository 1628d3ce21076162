-- Sectors by yearly sales.
WITH totals AS (SELECT sales_year, id_seasonal, sector, sum(value) AS total FROM usable GROUP BY ALL),
overall AS (SELECT sales_year, id_seasonal, sum(total) AS total FROM totals GROUP BY ALL)
SELECT t.sales_year, t.id_seasonal, t.sector, t.total AS total_value,
    rank() OVER (PARTITION BY t.sales_year, t.id_seasonal ORDER BY t.total DESC)::INT AS sales_rank,
    CASE WHEN o.total > 0 THEN t.total / o.total END AS share,
    coalesce(p.total, 0) AS previous_value,
    CASE WHEN po.total > 0 THEN (t.total - coalesce(p.total, 0)) / po.total END AS growth_contribution
FROM totals t
JOIN overall o ON o.sales_year = t.sales_year AND o.id_seasonal = t.id_seasonal
LEFT JOIN totals p ON p.sales_year = t.sales_year - 1 AND p.id_seasonal = t.id_seasonal AND p.sector = t.sector
LEFT JOIN overall po ON po.sales_year = t.sales_year - 1 AND po.id_seasonal = t.id_seasonal
