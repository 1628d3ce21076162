-- Parents, roots and levels of the industry codes.
WITH above AS (
    SELECT c.id AS code, a.id AS ancestor
    FROM dim_naics c JOIN dim_naics a ON a.id <> '' AND a.id <> c.id AND starts_with(c.id, a.id)
),
placed AS (
    SELECT id AS id_naics, arg_max(ancestor, length(ancestor)) AS parent_id,
        coalesce(arg_min(ancestor, length(ancestor)), id) AS root_id, count(ancestor)::INT AS depth
    FROM dim_naics LEFT JOIN above ON code = id GROUP BY id
)
SELECT *,
    (SELECT count(*) FROM placed c WHERE c.parent_id = p.id_naics) AS n_children,
    (SELECT count(*) FROM above WHERE ancestor = p.id_naics) AS n_descendants
FROM placed p
