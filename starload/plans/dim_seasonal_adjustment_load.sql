-- The stored variants, and the unseen ones numbered by first appearance.
SELECT *, NULL AS added_from FROM dim_seasonal_adjustment
UNION ALL
SELECT (SELECT coalesce(max(id_seasonal), 0) FROM variants) + row_number() OVER (ORDER BY file_no, line_no),
    variant, file_name
FROM (
    SELECT * FROM pending ANTI JOIN variants USING (variant)
    WHERE complete AND length(variant) <= 50
    QUALIFY row_number() OVER (PARTITION BY variant ORDER BY file_no, line_no) = 1
)
