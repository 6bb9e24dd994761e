-- A 500-word vocabulary per corpus of the listed files.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
c AS (
    SELECT g, word, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS cnt
    FROM (SELECT m.corpus AS g, nullif(regexp_replace(lower(r.ngram), '[^a-z]', '', 'g'), '') AS word, r.occurrences FROM onegram_rows r JOIN ngram_files m ON r.file_id = m.file_id WHERE r.year > 1990) x
    WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
    GROUP BY g, word
),
t AS (SELECT g, SUM(cnt) AS total FROM c GROUP BY g)
SELECT c.g AS corpus, c.word, c.cnt, CAST(c.cnt AS DOUBLE) / CAST(t.total AS DOUBLE) AS frequency,
       CAST(row_number() OVER (PARTITION BY c.g ORDER BY c.cnt DESC, c.word ASC) - 1 AS BIGINT) AS rank
FROM c JOIN t ON c.g = t.g
WHERE c.cnt > 5
QUALIFY row_number() OVER (PARTITION BY c.g ORDER BY c.cnt DESC, c.word ASC) <= 500
