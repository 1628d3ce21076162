-- The rows that lack a field.
SELECT *, concat_ws(',',
    if(ref_date IS NULL, 'ref_date', NULL), if(geo IS NULL, 'geo', NULL), if(dguid IS NULL, 'dguid', NULL),
    if(seasonal_adjustment IS NULL, 'seasonal_adjustment', NULL),
    if(naics IS NULL, 'naics', NULL), if(value IS NULL, 'value', NULL)) AS missing_fields
FROM (
    SELECT file_name, line_no,
        if(ref_date IN missing, NULL, ref_date) AS ref_date,
        if(geo IN missing, NULL, geo) AS geo,
        if(dguid IN missing, NULL, dguid) AS dguid,
        if(variant IN missing, NULL, variant) AS seasonal_adjustment,
        if(naics IN missing, NULL, naics) AS naics,
        if(value IN missing, NULL, value) AS value
    FROM landed, markers WHERE NOT complete
)
