-- Yearly sales and national share per province.
WITH totals AS (
    SELECT sales_year, id_seasonal, id_province, province, latitude AS north, longitude AS east,
        sum(value) AS total_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS number
    FROM usable JOIN provinces USING (id_province)
    GROUP BY ALL
)
SELECT sales_year, id_seasonal, id_province, province,
    CASE WHEN regexp_full_match(north, number) AND isfinite(try_cast(north AS DOUBLE))
        THEN north::DOUBLE END AS latitude,
    CASE WHEN regexp_full_match(east, number) AND isfinite(try_cast(east AS DOUBLE))
        THEN east::DOUBLE END AS longitude,
    total_value,
    CASE WHEN sum(total_value) OVER nation > 0 THEN total_value / sum(total_value) OVER nation END AS share
FROM totals
WINDOW nation AS (PARTITION BY sales_year, id_seasonal)
