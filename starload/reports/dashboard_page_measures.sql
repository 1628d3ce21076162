-- The dashboard's tiles, from the points that no other point covers.
WITH known AS (
    SELECT *, year(sales_month)::INT AS sales_year, left(id_naics, 3) AS sector
    FROM points SEMI JOIN provinces USING (id_province) JOIN industries USING (id_naics)
),
net AS (
    SELECT sales_year, id_seasonal, sales_month, id_province, sector, sum(value) AS value
    FROM known p
    WHERE NOT EXISTS (
        FROM known a
        WHERE a.sales_month = p.sales_month AND a.id_province = p.id_province AND a.id_seasonal = p.id_seasonal
            AND a.id_naics NOT IN ('', p.id_naics) AND starts_with(p.id_naics, a.id_naics))
    GROUP BY ALL
),
tiles AS (
    SELECT tile, n.sales_year, n.id_seasonal,
        if(tile = 'trend', n.sales_month, NULL) AS sales_month,
        if(tile = 'map', n.id_province, NULL) AS id_province,
        if(tile = 'ranking', n.sector, NULL) AS sector,
        sum(n.value) AS total_value,
        CASE WHEN sum(b.value) > 0 THEN sum(n.value - b.value) / sum(b.value) END AS growth
    FROM net n
    LEFT JOIN net b ON b.id_seasonal = n.id_seasonal AND b.id_province = n.id_province
        AND b.sector = n.sector AND b.sales_month + INTERVAL 1 YEAR = n.sales_month,
        unnest(['headline', 'trend', 'map', 'ranking']) AS kinds(tile)
    GROUP BY ALL
),
leaders AS (
    SELECT sales_year, id_seasonal, sector, first(industry ORDER BY total DESC, id_naics) AS leading_industry
    FROM (SELECT sales_year, id_seasonal, sector, id_naics, industry, sum(value) AS total FROM known GROUP BY ALL) k
    WHERE NOT EXISTS (FROM industries i WHERE k.id_naics NOT IN ('', i.id_naics) AND starts_with(i.id_naics, k.id_naics))
    GROUP BY ALL
)
SELECT if(tile = 'ranking', 'sectors', 'main') AS page, tile, sales_year, id_seasonal, variant,
    sales_month, id_province, province,
    if(isfinite(try_cast(p.latitude AS DOUBLE)), p.latitude::DOUBLE, NULL) AS latitude,
    if(isfinite(try_cast(p.longitude AS DOUBLE)), p.longitude::DOUBLE, NULL) AS longitude,
    sector, leading_industry, total_value,
    CASE WHEN sum(total_value) OVER items > 0 THEN total_value / sum(total_value) OVER items END AS share,
    rank() OVER (items ORDER BY total_value DESC)::INT AS sales_rank, growth
FROM tiles JOIN variants USING (id_seasonal)
LEFT JOIN provinces p USING (id_province) LEFT JOIN leaders USING (sales_year, id_seasonal, sector)
WINDOW items AS (PARTITION BY sales_year, id_seasonal, tile)
