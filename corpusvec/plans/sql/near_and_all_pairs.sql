-- In-vocabulary pairs after 1990, over all distances and at most two tokens apart.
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
r5 AS (
    SELECT row_number() OVER () AS rid, ngram, year, occurrences
    FROM fivegram_rows WHERE ngram IS NOT NULL AND year > 1990
),
pieces AS (
    SELECT rid, year, occurrences,
           unnest(string_split(ngram, ' ')) AS piece,
           unnest(generate_series(1, len(string_split(ngram, ' ')))) AS pos
    FROM r5
),
toks AS (
    SELECT rid, year, occurrences, pos, nullif(regexp_replace(lower(piece), '[^a-z]', '', 'g'), '') AS t FROM pieces
),
kept AS (SELECT rid, occurrences, t, row_number() OVER (PARTITION BY rid ORDER BY pos) AS k FROM toks WHERE t IS NOT NULL AND t NOT IN (SELECT w FROM sw)),
pc AS (
    SELECT a.t AS w1, b.t AS w2, CAST(SUM(COALESCE(a.occurrences, 0)) AS BIGINT) AS cnt,
           SUM(COALESCE(a.occurrences, 0) / (b.k - a.k)) FILTER (WHERE b.k - a.k <= 2) AS near_cnt
    FROM kept a JOIN kept b ON a.rid = b.rid AND a.k < b.k
    WHERE a.t IN (SELECT word FROM voc) AND b.t IN (SELECT word FROM voc)
    GROUP BY a.t, b.t
)
SELECT w1, w2, CASE WHEN cnt > 0 THEN cnt END AS cnt, CASE WHEN cnt > 0 THEN cnt / (SELECT SUM(cnt) FROM pc) END AS frequency,
       CASE WHEN near_cnt > 0 THEN near_cnt END AS near_cnt,
       CASE WHEN near_cnt > 0 THEN near_cnt / (SELECT SUM(near_cnt) FROM pc) END AS near_frequency
FROM pc WHERE cnt > 0 OR near_cnt > 0
