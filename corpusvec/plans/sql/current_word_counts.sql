-- Per-word counts after 1990 over listed, unreplaced files, with the number of contributing files.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
)
SELECT word, CAST(SUM(COALESCE(occurrences, 0)) AS BIGINT) AS cnt, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM (
    SELECT nullif(regexp_replace(lower(r.ngram), '[^a-z]', '', 'g'), '') AS word, r.occurrences, r.file_id
    FROM onegram_rows r JOIN ngram_files m ON r.file_id = m.file_id
    WHERE r.year > 1990 AND r.file_id NOT IN (SELECT supersedes FROM ngram_files WHERE supersedes IS NOT NULL)
) x
WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
GROUP BY word
