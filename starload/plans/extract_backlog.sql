-- The source months ahead of each cursor, before and after the first missing one.
WITH ahead AS (
    SELECT dest_folder, n_rows, date_diff('month', target, sales_month) + 1
        = row_number() OVER (PARTITION BY dest_folder ORDER BY sales_month) AS due
    FROM cursor_targets
    JOIN (SELECT sales_month, count(*) AS n_rows FROM source GROUP BY ALL) ON sales_month >= target
)
SELECT dest_folder, if(year(target) <= 9999, strftime(target, '%Y-%m'), NULL) AS target_month,
    count(*) FILTER (due) AS months_due, coalesce(sum(n_rows) FILTER (due), 0)::BIGINT AS rows_due,
    count(*) FILTER (NOT due) AS months_stuck, coalesce(sum(n_rows) FILTER (NOT due), 0)::BIGINT AS rows_stuck
FROM extract_cursors LEFT JOIN cursor_targets USING (dest_folder) LEFT JOIN ahead USING (dest_folder)
GROUP BY ALL
