-- The source rows of each cursor's next month.
SELECT dest_folder, ref_date AS last_month, ref_date,
    if(geo IN missing, NULL, geo) AS geo,
    if(dguid IN missing, NULL, dguid) AS dguid,
    if(seasonal_adjustment IN missing, NULL, seasonal_adjustment) AS seasonal_adjustment,
    if(naics IN missing, NULL, naics) AS naics,
    if(uom IN missing, NULL, uom) AS uom,
    if(series_ref IN missing, NULL, series_ref) AS series_ref,
    if(value IN missing, NULL, value) AS value,
    if(status IN missing, NULL, status) AS status,
    if(note IN missing, NULL, note) AS note
FROM cursor_targets JOIN source_observations ON ref_date = strftime(target, '%Y-%m'), markers
