-- Each file's facts against those of older files.
WITH facts AS (
    SELECT DISTINCT file_no, [sales_month::VARCHAR, id_province::VARCHAR, variant, id_naics] AS cell, amount
    FROM landed JOIN listed USING (file_name) WHERE observed
),
judged AS (
    SELECT *, file_no > min(file_no) OVER (PARTITION BY cell, amount) AS repeated,
        file_no > min(file_no) OVER (PARTITION BY cell) AS known_cell
    FROM facts
),
contents AS (SELECT file_no, list((cell, amount) ORDER BY cell, amount) AS content FROM facts GROUP BY file_no),
copies AS (
    SELECT c.file_no, arg_min(file_name, o.file_no) AS copy_of
    FROM contents c JOIN contents o ON o.content = c.content AND o.file_no < c.file_no
    JOIN listed ON listed.file_no = o.file_no
    GROUP BY c.file_no
)
SELECT file_name, count(cell) AS n_facts, count(*) FILTER (repeated) AS repeated_facts,
    count(*) FILTER (known_cell AND NOT repeated) AS revised_facts,
    count(*) FILTER (NOT known_cell) AS new_facts, copy_of
FROM listed LEFT JOIN judged USING (file_no) LEFT JOIN copies USING (file_no)
GROUP BY ALL
