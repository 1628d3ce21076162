-- Source against warehouse, comparing each cell's sets of values.
WITH published AS (
    SELECT sales_month, id_province, variant, id_naics, list_sort(list(amount)) AS theirs
    FROM source_facts GROUP BY ALL
),
stored AS (
    SELECT sales_month, id_province, variant, id_naics, list_sort(list(DISTINCT value)) AS ours
    FROM named GROUP BY ALL
)
SELECT sales_month, id_province,
    count(*) FILTER (theirs = ours) AS equal_cells, count(*) FILTER (theirs <> ours) AS differing_cells,
    count(*) FILTER (ours IS NULL) AS source_only_cells, count(*) FILTER (theirs IS NULL) AS stored_only_cells,
    coalesce(sum(list_sum(theirs)), 0) AS source_value, coalesce(sum(list_sum(ours)), 0) AS stored_value
FROM published FULL JOIN stored USING (sales_month, id_province, variant, id_naics)
WHERE sales_month IN (SELECT sales_month FROM published INTERSECT SELECT sales_month FROM stored)
GROUP BY ALL
