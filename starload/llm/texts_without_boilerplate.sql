-- The sources of every line are counted exactly, with no sketch and no hash.
WITH split_texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
single_lines AS (SELECT row_no, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split_texts),
bare_lines AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM single_lines),
marked AS (SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS gone FROM bare_lines)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (gone) AS n_removed,
       CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '') END AS text
FROM split_texts LEFT JOIN marked USING (row_no)
GROUP BY row_no, doc_id
