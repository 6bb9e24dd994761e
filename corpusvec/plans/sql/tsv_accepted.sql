-- Well-formed raw lines as typed rows with the file's n and corpus.
WITH l AS (
    SELECT file_id, line_no, line, regexp_replace(line, '\r$', '') AS txt FROM tsv_lines
),
f AS (
    SELECT file_id, line_no, line, string_split(txt, chr(9)) AS f FROM l WHERE txt <> ''
),
chk AS (
    SELECT *, len(f) AS nf,
        CASE
            WHEN NOT (f[2] = '' OR (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL)) THEN 2
            WHEN NOT (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)) THEN 3
            WHEN NOT (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)) THEN 4
            WHEN NOT (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)) THEN 5
        END AS bad
    FROM f
),
acc AS (
    SELECT c.file_id, c.line_no, nullif(c.f[1], '') AS ngram, CASE WHEN regexp_full_match(c.f[2], '-?[0-9]+') THEN TRY_CAST(c.f[2] AS INTEGER) END AS year, CASE WHEN regexp_full_match(c.f[3], '-?[0-9]+') THEN TRY_CAST(c.f[3] AS BIGINT) END AS occurrences, CASE WHEN regexp_full_match(c.f[4], '-?[0-9]+') THEN TRY_CAST(c.f[4] AS BIGINT) END AS pages, CASE WHEN regexp_full_match(c.f[5], '-?[0-9]+') THEN TRY_CAST(c.f[5] AS BIGINT) END AS books, m.n, m.corpus
    FROM chk c LEFT JOIN ngram_files m ON c.file_id = m.file_id
    WHERE c.nf = 5 AND c.bad IS NULL
)
SELECT * FROM acc
