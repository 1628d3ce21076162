-- Every window is written out and compared as text. Different texts under one id come in no set order here.
WITH in_order AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
single_words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM in_order),
passages AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM single_words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
compared AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY row_no, place) > 1 AS is_repeat
    FROM passages),
marked AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 19 PRECEDING) AS gone FROM compared),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS begins FROM marked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       count(*) FILTER (begins) AS n_repeats
FROM in_order LEFT JOIN runs USING (row_no)
GROUP BY row_no, doc_id
