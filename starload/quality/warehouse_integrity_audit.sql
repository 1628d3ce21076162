-- The state of the star's keys.
WITH keys AS (
    SELECT 'province' AS kind, id_province::VARCHAR AS id FROM fact_sales
    UNION ALL SELECT 'naics', id_naics FROM fact_sales
    UNION ALL SELECT 'variant', id_seasonal::VARCHAR FROM fact_sales
),
members AS (
    SELECT 'province' AS kind, id::VARCHAR AS id, name,
        length(name) > 50 OR length(latitude) > 20 OR length(longitude) > 20 AS overlong
    FROM dim_province
    UNION ALL SELECT 'naics', id, name, length(id) > 10 OR length(name) > 100 FROM dim_naics
    UNION ALL SELECT 'variant', id::VARCHAR, name, length(name) > 50 FROM dim_seasonal_adjustment
),
shared AS (SELECT kind, name FROM members WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT dimension,
    (SELECT count(*) FROM keys WHERE kind = dimension AND id IS NULL) AS null_keys,
    (SELECT count(id) FROM keys ANTI JOIN members USING (kind, id) WHERE kind = dimension) AS orphan_facts,
    (SELECT count(*) FROM keys SEMI JOIN members USING (kind, id) WHERE kind = dimension) AS matched_facts,
    (SELECT count(*) FROM members WHERE kind = dimension) AS n_members,
    (SELECT count(*) FROM members ANTI JOIN keys USING (kind, id) WHERE kind = dimension) AS unused_members,
    (SELECT count(*) FROM members WHERE kind = dimension AND overlong) AS overlong_members,
    (SELECT count(*) FROM shared WHERE kind = dimension) AS shared_names
FROM unnest(['province', 'naics', 'variant']) AS dimensions(dimension)
