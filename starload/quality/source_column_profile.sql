-- A profile of each source column.
WITH texts AS (
    SELECT column_name, text, count(*) AS n
    FROM source_observations UNPIVOT (text FOR column_name IN (COLUMNS(*))), markers
    WHERE NOT list_contains(missing, text)
    GROUP BY ALL
)
SELECT column_name,
    ((SELECT count(*) FROM source_observations) - coalesce(sum(n), 0))::BIGINT AS n_missing,
    coalesce(sum(n), 0)::BIGINT AS n_present, count(text) AS n_distinct,
    coalesce(sum(n) FILTER (regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(text AS DOUBLE))), 0)::BIGINT AS n_numeric,
    min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) AS top_text, coalesce(max(n), 0) AS top_count
FROM unnest(['ref_date', 'geo', 'dguid', 'seasonal_adjustment', 'naics',
    'uom', 'series_ref', 'value', 'status', 'note']) AS source_columns(column_name)
LEFT JOIN texts USING (column_name)
GROUP BY column_name
