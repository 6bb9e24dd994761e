-- Skip-gram pair records after 1990 with both words in the vocabulary, as ranks and frequencies.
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
kept AS (SELECT * FROM toks WHERE t IS NOT NULL AND t NOT IN (SELECT w FROM sw)),
pairs AS (
    SELECT a.t AS w1, b.t AS w2, a.year, a.occurrences
    FROM kept a JOIN kept b ON a.rid = b.rid AND a.pos < b.pos
),
enc AS (
    SELECT p.w1, p.w2, v1.rank AS r1, v2.rank AS r2, v1.frequency AS p1, v2.frequency AS p2, p.occurrences
    FROM pairs p JOIN voc v1 ON p.w1 = v1.word JOIN voc v2 ON p.w2 = v2.word
)
SELECT r1, r2, p1, p2, occurrences FROM enc
