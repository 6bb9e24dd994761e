-- 5-gram rows passing year > 1990 AND occurrences > 40.
SELECT ngram, year, occurrences, pages, books, file_id FROM fivegram_rows
WHERE year > 1990 AND occurrences > 40
