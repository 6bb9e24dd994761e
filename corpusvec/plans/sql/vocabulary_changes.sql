-- Words that enter or leave the vocabulary (500 words, more than 5 occurrences after 1990) from one delivery day to the next.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
arrived AS (
    SELECT CAST(timezone('UTC', m.delivered_at) AS DATE) AS d, r.year, nullif(regexp_replace(lower(r.ngram), '[^a-z]', '', 'g'), '') AS word, r.occurrences
    FROM onegram_rows r JOIN ngram_files m ON r.file_id = m.file_id
),
days AS (SELECT d, row_number() OVER (ORDER BY d) AS k FROM (SELECT DISTINCT d FROM arrived)),
sums AS (
    SELECT days.k, a.word, CAST(SUM(COALESCE(a.occurrences, 0)) AS BIGINT) AS cnt
    FROM days JOIN arrived a ON a.d <= days.d
    WHERE a.year > 1990 AND a.word IS NOT NULL AND a.word NOT IN (SELECT w FROM sw)
    GROUP BY days.k, a.word
),
ranked AS (
    SELECT k, word, cnt, row_number() OVER (PARTITION BY k ORDER BY cnt DESC, word) AS place
    FROM sums WHERE cnt > 5 AND k NOT IN (SELECT k FROM sums GROUP BY k HAVING SUM(cnt) = 0)
),
vocab AS (SELECT k, word FROM ranked WHERE place <= 500),
changes AS (
    SELECT k, word, 'enter' AS change FROM vocab WHERE (k - 1, word) NOT IN (SELECT (k, word) FROM vocab)
    UNION ALL
    SELECT k + 1, word, 'leave' FROM vocab WHERE (k + 1, word) NOT IN (SELECT (k, word) FROM vocab)
)
SELECT days.d AS delivery_date, c.word, c.change, sums.cnt
FROM changes c JOIN days ON days.k = c.k JOIN sums ON sums.k = c.k AND sums.word = c.word
