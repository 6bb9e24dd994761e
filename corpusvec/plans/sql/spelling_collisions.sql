-- Words reached from two or more raw spellings, their weight and heaviest spelling.
WITH s AS (
    SELECT word, raw, SUM(COALESCE(occurrences, 0)) AS w
    FROM (SELECT nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') AS word, ngram AS raw, occurrences FROM onegram_rows WHERE ngram IS NOT NULL) r
    WHERE word IS NOT NULL GROUP BY word, raw
),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY w DESC, raw ASC) AS k FROM s)
SELECT word, CAST(count(*) AS BIGINT) AS spellings, CAST(SUM(w) AS BIGINT) AS cnt,
       max(CASE WHEN k = 1 THEN raw END) AS top_spelling
FROM r GROUP BY word HAVING count(*) >= 2
