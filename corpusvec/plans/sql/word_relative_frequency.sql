-- Words with cnt > 0 and their share of the grand total taken before the band.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
c AS (
    SELECT word, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS cnt
    FROM (SELECT nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') AS word, occurrences FROM onegram_rows) r
    WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
    GROUP BY word
)
SELECT word, cnt, CAST(cnt AS DOUBLE) / CAST((SELECT SUM(cnt) FROM c) AS DOUBLE) AS frequency
FROM c WHERE cnt > 0 AND (SELECT SUM(cnt) FROM c) <> 0
