-- Cosine of each word's positive PMI contexts up to 1990 and after.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
wc AS (
    SELECT late, word, SUM(COALESCE(occurrences, 0)) AS cnt
    FROM (SELECT year > 1990 AS late, nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') AS word, occurrences
          FROM onegram_rows WHERE year IS NOT NULL) r
    WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
    GROUP BY late, word
),
p AS (
    SELECT late, word, cnt, CAST(cnt AS DOUBLE) / CAST(SUM(cnt) OVER (PARTITION BY late) AS DOUBLE) AS p FROM wc
    QUALIFY cnt > 5
),
w AS (SELECT word FROM p GROUP BY word HAVING COUNT(*) = 2),
r5 AS (SELECT row_number() OVER () AS rid, ngram, year > 1990 AS late, occurrences FROM fivegram_rows WHERE ngram IS NOT NULL AND year IS NOT NULL),
pieces AS (
    SELECT rid, late, occurrences, unnest(string_split(ngram, ' ')) AS piece,
           unnest(generate_series(1, len(string_split(ngram, ' ')))) AS pos
    FROM r5
),
toks AS (SELECT rid, late, occurrences, pos, regexp_replace(lower(piece), '[^a-z]', '', 'g') AS t FROM pieces),
kept AS (SELECT * FROM toks WHERE t IN (SELECT word FROM w)),
pc AS (
    SELECT a.late, a.t AS w1, b.t AS w2, SUM(COALESCE(a.occurrences, 0)) AS cnt
    FROM kept a JOIN kept b ON a.rid = b.rid AND a.pos < b.pos
    GROUP BY a.late, a.t, b.t
),
pt AS (SELECT late, CAST(SUM(cnt) AS DOUBLE) AS total FROM pc GROUP BY late),
pm AS (
    SELECT pc.late, w1, w2, greatest(ln(pc.cnt / pt.total / p1.p / p2.p), 0.0) AS v
    FROM pc JOIN pt ON pc.late = pt.late
    JOIN p p1 ON p1.late = pc.late AND p1.word = w1 JOIN p p2 ON p2.late = pc.late AND p2.word = w2
    WHERE pc.cnt > 0
),
cells AS (
    SELECT late, i, j, SUM(v) AS v FROM (SELECT late, w1 AS i, w2 AS j, v FROM pm UNION ALL SELECT late, w2, w1, v FROM pm) m
    GROUP BY late, i, j HAVING SUM(v) <> 0
),
len AS (SELECT late, i, sqrt(SUM(v * v)) AS n FROM cells GROUP BY late, i),
dots AS (SELECT a.i, SUM(a.v * b.v) AS d FROM cells a JOIN cells b ON a.i = b.i AND a.j = b.j AND NOT a.late AND b.late GROUP BY a.i)
SELECT a.i AS word, CAST(pa.cnt AS BIGINT) AS cnt_before, CAST(pb.cnt AS BIGINT) AS cnt_after, COALESCE(d, 0.0) / (a.n * b.n) AS similarity
FROM len a JOIN len b ON a.i = b.i AND NOT a.late AND b.late
JOIN p pa ON pa.word = a.i AND NOT pa.late JOIN p pb ON pb.word = a.i AND pb.late
LEFT JOIN dots ON dots.i = a.i
