-- Row counts and totals per source month.
SELECT if(sales_month IS NULL, 'none', ref_date) AS ref_month, count(*) AS n_rows,
    count(*) FILTER (complete) AS complete_rows, coalesce(sum(amount), 0) AS total_amount
FROM source GROUP BY ALL
