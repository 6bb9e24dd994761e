-- Per UTC delivery date of the file and word: summed weight after 1990.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
)
SELECT d AS delivery_date, word, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS cnt
FROM (
    SELECT CAST(timezone('UTC', m.delivered_at) AS DATE) AS d, nullif(regexp_replace(lower(r.ngram), '[^a-z]', '', 'g'), '') AS word, r.occurrences
    FROM onegram_rows r JOIN ngram_files m ON r.file_id = m.file_id
    WHERE r.year > 1990
) x
WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
GROUP BY d, word
