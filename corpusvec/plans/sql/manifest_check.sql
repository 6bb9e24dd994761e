-- Every file id seen in the manifest or the data, with row counts and flags.
WITH ids AS (
    SELECT file_id FROM ngram_files UNION SELECT file_id FROM onegram_rows
    UNION SELECT file_id FROM fivegram_rows UNION SELECT file_id FROM tsv_lines
),
o AS (SELECT file_id, count(*) AS c FROM onegram_rows GROUP BY file_id),
fv AS (SELECT file_id, count(*) AS c FROM fivegram_rows GROUP BY file_id),
tl AS (SELECT file_id, count(*) AS c FROM tsv_lines GROUP BY file_id),
rep AS (SELECT DISTINCT supersedes AS file_id FROM ngram_files WHERE supersedes IS NOT NULL)
SELECT ids.file_id, m.file_id IS NOT NULL AS in_manifest, m.n,
       CAST(COALESCE(o.c, 0) AS BIGINT) AS onegram, CAST(COALESCE(fv.c, 0) AS BIGINT) AS fivegram,
       CAST(COALESCE(tl.c, 0) AS BIGINT) AS lines, rep.file_id IS NOT NULL AS replaced,
       CASE WHEN m.file_id IS NULL THEN NULL
            ELSE (m.n = 5 AND COALESCE(o.c, 0) > 0) OR (m.n = 1 AND COALESCE(fv.c, 0) > 0) END AS misplaced
FROM ids
LEFT JOIN ngram_files m ON m.file_id = ids.file_id
LEFT JOIN o ON o.file_id = ids.file_id
LEFT JOIN fv ON fv.file_id = ids.file_id
LEFT JOIN tl ON tl.file_id = ids.file_id
LEFT JOIN rep ON rep.file_id = ids.file_id
