-- 5-gram rows of files not replaced, with corpus and shard of their file.
SELECT r.ngram, r.year, r.occurrences, r.pages, r.books, r.file_id, m.corpus, m.shard
FROM fivegram_rows r LEFT JOIN ngram_files m ON r.file_id = m.file_id
WHERE r.file_id NOT IN (SELECT supersedes FROM ngram_files WHERE supersedes IS NOT NULL)
