-- Every ordered pair of surviving tokens (earlier, later) of every 5-gram row, with its year and weight.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
r5 AS (
    SELECT row_number() OVER () AS rid, ngram, year, occurrences
    FROM fivegram_rows WHERE ngram IS NOT NULL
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
)
SELECT w1, w2, year, occurrences FROM pairs
