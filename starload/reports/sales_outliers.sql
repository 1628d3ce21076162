-- Points with a modified z-score beyond 3.5.
WITH centred AS (
    SELECT *, median(value) OVER series AS series_median FROM points
    WINDOW series AS (PARTITION BY id_province, id_seasonal, id_naics)
    QUALIFY count(*) OVER series >= 12
),
spread AS (
    SELECT *, median(abs(value - series_median)) OVER series AS series_mad FROM centred
    WINDOW series AS (PARTITION BY id_province, id_seasonal, id_naics)
)
SELECT *, 0.6745 * (value - series_median) / series_mad AS score
FROM spread WHERE series_mad > 0 AND abs(score) > 3.5
