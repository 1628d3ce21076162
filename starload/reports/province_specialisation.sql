-- Location quotients.
SELECT *,
    total_value / sum(total_value) OVER (PARTITION BY sales_year, id_seasonal, id_province) AS province_share,
    sum(total_value) OVER (PARTITION BY sales_year, id_seasonal, sector)
        / sum(total_value) OVER (PARTITION BY sales_year, id_seasonal) AS national_share,
    province_share / national_share AS location_quotient
FROM (
    SELECT sales_year, id_seasonal, id_province, sector, sum(value) AS total_value
    FROM usable WHERE value > 0 GROUP BY ALL
)
