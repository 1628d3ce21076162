-- Texts that do not fit their column.
WITH coded AS (SELECT * FROM source WHERE complete AND id_naics IS NOT NULL)
SELECT *, count(*) AS n_rows
FROM (
    SELECT ref_date, 'month' AS rule, ref_date AS bad_text FROM coded WHERE sales_month IS NULL
    UNION ALL SELECT ref_date, 'province_key', dguid FROM coded WHERE id_province IS NULL
    UNION ALL SELECT ref_date, 'amount', value FROM coded WHERE amount IS NULL
    UNION ALL SELECT ref_date, 'geo_length', geo FROM coded WHERE length(geo) > 50
    UNION ALL SELECT ref_date, 'variant_length', variant FROM coded WHERE length(variant) > 50
    UNION ALL SELECT ref_date, 'code_length', id_naics FROM coded WHERE length(id_naics) > 10
    UNION ALL SELECT ref_date, 'label_length', label FROM coded WHERE length(label) > 100
)
GROUP BY ALL
