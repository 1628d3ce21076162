-- Row counts through the cleaning stages.
SELECT file_name, count(line_no) AS rows_read, count(*) FILTER (complete) AS complete_rows,
    count(DISTINCT [ref_date, geo, dguid, variant, naics, value]) FILTER (complete) AS distinct_rows,
    count(DISTINCT [ref_date, geo, dguid, variant, naics, value])
        FILTER (complete AND id_naics IS NOT NULL) AS coded_rows,
    count(DISTINCT (sales_month, id_province, variant, id_naics, amount)) FILTER (observed) AS n_facts,
    count(DISTINCT id_province) FILTER (complete) AS n_provinces,
    count(DISTINCT id_naics) FILTER (complete) AS n_industries,
    count(DISTINCT variant) FILTER (complete) AS n_variants
FROM landing_files LEFT JOIN landed USING (file_name)
GROUP BY file_name
