-- Per redelivered file: keys kept, changed, added and dropped against the file it replaces.
WITH links AS (SELECT file_id AS new_file_id, supersedes AS old_file_id FROM ngram_files WHERE supersedes IS NOT NULL),
k AS (
    SELECT file_id, ngram, year,
           list(struct_pack(o := occurrences, p := pages, b := books) ORDER BY occurrences, pages, books) AS ms
    FROM fivegram_rows GROUP BY file_id, ngram, year
),
sizes AS (SELECT file_id, count(*) AS n FROM fivegram_rows GROUP BY file_id),
o AS (SELECT l.new_file_id, k.ngram, k.year, k.ms FROM links l JOIN k ON k.file_id = l.old_file_id),
nw AS (SELECT l.new_file_id, k.ngram, k.year, k.ms FROM links l JOIN k ON k.file_id = l.new_file_id),
b AS (
    SELECT COALESCE(o.new_file_id, nw.new_file_id) AS new_file_id, o.ms AS oms, nw.ms AS nms
    FROM o FULL OUTER JOIN nw
      ON o.new_file_id = nw.new_file_id AND o.ngram IS NOT DISTINCT FROM nw.ngram AND o.year IS NOT DISTINCT FROM nw.year
),
c AS (
    SELECT new_file_id,
           count(*) FILTER (WHERE oms IS NOT NULL AND nms IS NOT NULL AND oms IS NOT DISTINCT FROM nms) AS same,
           count(*) FILTER (WHERE oms IS NOT NULL AND nms IS NOT NULL AND oms IS DISTINCT FROM nms) AS changed,
           count(*) FILTER (WHERE oms IS NULL AND nms IS NOT NULL) AS added,
           count(*) FILTER (WHERE oms IS NOT NULL AND nms IS NULL) AS dropped
    FROM b GROUP BY new_file_id
)
SELECT l.new_file_id, l.old_file_id,
       CAST(COALESCE(so.n, 0) AS BIGINT) AS old_rows, CAST(COALESCE(sn.n, 0) AS BIGINT) AS new_rows,
       CAST(COALESCE(c.same, 0) AS BIGINT) AS same, CAST(COALESCE(c.changed, 0) AS BIGINT) AS changed,
       CAST(COALESCE(c.added, 0) AS BIGINT) AS added, CAST(COALESCE(c.dropped, 0) AS BIGINT) AS dropped
FROM links l
LEFT JOIN c ON c.new_file_id = l.new_file_id
LEFT JOIN sizes so ON so.file_id = l.old_file_id
LEFT JOIN sizes sn ON sn.file_id = l.new_file_id
