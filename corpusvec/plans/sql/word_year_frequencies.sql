-- Per (word, year) counts after 1990 over the grand total of all years.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
c AS (
    SELECT word, year, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS cnt
    FROM (SELECT nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') AS word, year, occurrences FROM onegram_rows WHERE year > 1990) r
    WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
    GROUP BY word, year
)
SELECT word, year, cnt, CAST(cnt AS DOUBLE) / CAST((SELECT SUM(cnt) FROM c) AS DOUBLE) AS frequency
FROM c WHERE cnt > 0
