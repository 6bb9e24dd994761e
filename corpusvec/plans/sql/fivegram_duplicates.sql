-- Groups of fully equal 5-gram rows (null equals null) with two or more copies.
SELECT ngram, year, occurrences, pages, books, file_id, CAST(count(*) AS BIGINT) AS copies
FROM fivegram_rows GROUP BY ngram, year, occurrences, pages, books, file_id
HAVING count(*) >= 2
