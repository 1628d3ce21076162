-- The distinct complete rows of each file.
SELECT file_name, ref_date, geo, dguid, seasonal_adjustment, naics, value, min(line_no) AS first_line
FROM landed WHERE complete GROUP BY ALL
