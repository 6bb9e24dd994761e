-- Each vocabulary word's share of all word weight in its year, after 1990.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
vc AS (
    SELECT word, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS cnt
    FROM (SELECT nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') AS word, occurrences FROM onegram_rows WHERE year > 1990) r
    WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
    GROUP BY word
),
voc AS (
    SELECT word, cnt, CAST(cnt AS DOUBLE) / CAST((SELECT SUM(cnt) FROM vc) AS DOUBLE) AS frequency,
           CAST(row_number() OVER (ORDER BY cnt DESC, word ASC) - 1 AS BIGINT) AS rank
    FROM vc WHERE cnt > 5
    QUALIFY row_number() OVER (ORDER BY cnt DESC, word ASC) <= 500
),
rec AS (
    SELECT word, year, occurrences
    FROM (SELECT nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') AS word, year, occurrences FROM onegram_rows WHERE year > 1990) r
    WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
),
yt AS (SELECT year, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS year_total FROM rec GROUP BY year),
wc AS (
    SELECT word, year, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS cnt
    FROM rec WHERE word IN (SELECT word FROM voc) GROUP BY word, year
)
SELECT wc.word, wc.year, wc.cnt, yt.year_total, CAST(wc.cnt AS DOUBLE) / CAST(yt.year_total AS DOUBLE) AS share
FROM wc JOIN yt ON wc.year = yt.year WHERE yt.year_total <> 0
