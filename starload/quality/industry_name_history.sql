-- The versions of each industry's label.
WITH monthly AS (
    SELECT id_naics, sales_month, first(label ORDER BY n DESC, label) AS industry
    FROM (SELECT id_naics, sales_month, label, count(*) AS n FROM source WHERE complete GROUP BY ALL)
    WHERE id_naics IS NOT NULL AND sales_month IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, industry IS DISTINCT FROM lag(industry) OVER (PARTITION BY id_naics ORDER BY sales_month) AS changed
    FROM monthly
),
versions AS (
    SELECT id_naics, version_no, industry, min(sales_month) AS valid_from, count(*) AS n_months
    FROM (
        SELECT *, sum(changed::INT) OVER (PARTITION BY id_naics ORDER BY sales_month)::INT AS version_no
        FROM changes
    )
    GROUP BY ALL
)
SELECT id_naics, version_no, industry, valid_from,
    lead(valid_from) OVER (PARTITION BY id_naics ORDER BY version_no) AS valid_to, n_months
FROM versions
