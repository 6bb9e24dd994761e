-- Non-blank raw lines that are not well-formed, with the first reason.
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
)
SELECT file_id, line_no, line,
       CASE WHEN nf <> 5 THEN 'field_count' ELSE 'bad_number' END AS reason,
       CASE WHEN nf <> 5 THEN NULL ELSE CAST(bad AS INTEGER) END AS field
FROM chk WHERE nf <> 5 OR bad IS NOT NULL
