-- The first five rows of each file, raw and clean.
SELECT file_name, stage, row_number() OVER (PARTITION BY file_name, stage ORDER BY line_no)::INT AS row_rank,
    line_no, ref_date, geo, dguid, seasonal_adjustment, naics, value
FROM (
    SELECT 'raw' AS stage, * FROM landed
    UNION ALL
    SELECT 'clean', * FROM landed WHERE complete
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, ref_date, geo, dguid, variant, naics, value)
)
QUALIFY row_rank <= 5
