-- The terms that the other statements are written in.
WITH markers AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
),
feed_texts AS NOT MATERIALIZED (
    SELECT NULL AS file_name, NULL AS line_no, ref_date, geo, dguid, seasonal_adjustment, naics, value
    FROM source_observations
    UNION ALL
    SELECT file_name, line_no, ref_date, geo, dguid, seasonal_adjustment, naics, value
    FROM landing_rows
),
feed AS NOT MATERIALIZED (
    SELECT
        feed_texts.*,
        NOT list_has_any(missing, [coalesce(ref_date, ''), coalesce(geo, ''), coalesce(dguid, ''),
            coalesce(seasonal_adjustment, ''), coalesce(naics, ''), coalesce(value, '')]) AS complete,
        CASE WHEN regexp_full_match(ref_date, '[1-9][0-9]{3}-(0[1-9]|1[0-2])')
            THEN try_cast(ref_date || '-01' AS DATE) END AS sales_month,
        CASE WHEN regexp_full_match(right(dguid, 2), '[0-9]+')
            THEN try_cast(right(dguid, 2) AS BIGINT) END AS id_province,
        seasonal_adjustment AS variant,
        CASE WHEN regexp_matches(naics, ' \[(.*?)\]')
            THEN regexp_extract(naics, ' \[(.*?)\]', 1) END AS id_naics,
        regexp_replace(
            regexp_replace(naics, '[\t-\r\x{85}\pZ]* \[.*\]', '', 'g'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS label,
        CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS amount,
        complete AND sales_month IS NOT NULL AND id_province IS NOT NULL
            AND id_naics IS NOT NULL AND amount IS NOT NULL AS observed
    FROM feed_texts, markers
),
source AS (SELECT * FROM feed WHERE file_name IS NULL),
landed AS (SELECT * FROM feed WHERE file_name IS NOT NULL),
listed AS (SELECT *, row_number() OVER (ORDER BY modified_at, file_name) AS file_no FROM landing_files),
pending_files AS (
    SELECT * FROM listed ANTI JOIN dim_file_log USING (file_name) WHERE file_name LIKE '%.csv'
),
pending AS (SELECT * FROM landed JOIN pending_files USING (file_name)),
pending_facts AS (
    SELECT DISTINCT file_name, file_no, sales_month, id_province, variant, id_naics, amount
    FROM pending WHERE observed
),
source_facts AS (
    SELECT DISTINCT sales_month, id_province, variant, id_naics, amount FROM source WHERE observed
),
located AS (
    SELECT name AS geo, min(latitude) AS latitude, min(longitude) AS longitude
    FROM (SELECT DISTINCT * FROM place_coordinates)
    WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY name HAVING count(*) = 1
),
provinces AS (SELECT id AS id_province, name AS province, latitude, longitude FROM dim_province),
industries AS (SELECT id AS id_naics, name AS industry FROM dim_naics),
variants AS (SELECT id AS id_seasonal, name AS variant FROM dim_seasonal_adjustment),
variant_ids AS (SELECT variant, min(id_seasonal) AS id_seasonal FROM variants GROUP BY variant),
usable AS (
    SELECT *, date_trunc('month', date_sales)::DATE AS sales_month,
        year(date_sales)::INT AS sales_year, left(id_naics, 3) AS sector
    FROM fact_sales
    WHERE date_sales IS NOT NULL AND id_province IS NOT NULL AND id_seasonal IS NOT NULL
        AND id_naics IS NOT NULL AND isfinite(value)
),
named AS (SELECT * FROM usable JOIN variants USING (id_seasonal) WHERE variant IS NOT NULL),
points AS (
    SELECT id_province, id_seasonal, id_naics, sales_month, avg(value) AS value FROM usable GROUP BY ALL
),
unadjusted_points AS (SELECT * FROM points JOIN variant_ids USING (id_seasonal) WHERE variant = 'Unadjusted'),
pairs AS (
    SELECT id_naics, id_province, sales_month, u.value AS unadjusted, a.value AS adjusted
    FROM unadjusted_points u
    JOIN (SELECT * FROM points JOIN variant_ids USING (id_seasonal) WHERE variant = 'Seasonally adjusted') a
        USING (id_naics, id_province, sales_month)
),
cursor_targets AS (
    SELECT dest_folder, try_cast(base || '-01' AS DATE) + to_months((last_month <> '0000-00')::INT) AS target
    FROM (SELECT *, if(last_month = '0000-00', start_month, last_month) AS base FROM extract_cursors)
    WHERE regexp_full_match(base, '[1-9][0-9]{3}-(0[1-9]|1[0-2])')
)
