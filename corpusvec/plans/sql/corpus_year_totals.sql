-- Per corpus and year of the current 1-gram rows: rows, occurrences, distinct words.
SELECT m.corpus, r.year, CAST(count(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(COALESCE(r.occurrences, 0)), 0) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT nullif(regexp_replace(lower(r.ngram), '[^a-z]', '', 'g'), '')) AS BIGINT) AS words
FROM onegram_rows r JOIN ngram_files m ON r.file_id = m.file_id
WHERE r.file_id NOT IN (SELECT supersedes FROM ngram_files WHERE supersedes IS NOT NULL)
GROUP BY m.corpus, r.year
