-- Each month's way from the source to the fact table.
WITH sightings AS (
    SELECT station, try_cast(text || '-01' AS DATE) AS sales_month
    FROM (
        SELECT 'source' AS station, ref_date AS text FROM source_observations
        UNION ALL SELECT 'landing', left(file_name, 7) FROM pending_files
        UNION ALL SELECT 'log', date_sales FROM dim_file_log
    )
    WHERE regexp_full_match(text, '[1-9][0-9]{3}-(0[1-9]|1[0-2])')
    UNION ALL SELECT 'facts', date_trunc('month', date_sales)::DATE FROM fact_sales
),
counts AS (
    SELECT sales_month, count(*) FILTER (station = 'source') AS source_rows,
        count(*) FILTER (station = 'landing') AS pending_files,
        count(*) FILTER (station = 'log') AS log_rows, count(*) FILTER (station = 'facts') AS n_facts
    FROM (
        SELECT unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE AS sales_month
        FROM sightings
    )
    LEFT JOIN sightings USING (sales_month)
    GROUP BY sales_month
)
SELECT *, CASE WHEN log_rows > 1 THEN 'logged_twice' WHEN log_rows > 0 AND n_facts > 0 THEN 'loaded'
    WHEN log_rows > 0 THEN 'logged_empty' WHEN n_facts > 0 THEN 'unlogged'
    WHEN pending_files > 0 THEN 'waiting' WHEN source_rows > 0 THEN 'not_extracted' ELSE 'gap' END AS load_state
FROM counts
