-- The 500-word ranked vocabulary after 1990 (band cnt > 5, frequency over the total before the band).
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
)
SELECT word, cnt, frequency, rank FROM voc
