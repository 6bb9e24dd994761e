-- Per table and file: rows with missing values or broken count relations.
SELECT 'onegram_rows' AS source, file_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ngram IS NULL) AS BIGINT) AS null_ngram,
       CAST(count(*) FILTER (WHERE ngram IS NOT NULL AND nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') IS NULL) AS BIGINT) AS empty_word,
       CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
       CAST(count(*) FILTER (WHERE occurrences IS NULL) AS BIGINT) AS null_occurrences,
       CAST(count(*) FILTER (WHERE occurrences <= 0) AS BIGINT) AS nonpositive_occurrences,
       CAST(count(*) FILTER (WHERE pages > occurrences) AS BIGINT) AS pages_over_occurrences,
       CAST(count(*) FILTER (WHERE books > pages) AS BIGINT) AS books_over_pages
FROM onegram_rows GROUP BY file_id
UNION ALL
SELECT 'fivegram_rows' AS source, file_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ngram IS NULL) AS BIGINT) AS null_ngram,
       CAST(count(*) FILTER (WHERE ngram IS NOT NULL AND nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') IS NULL) AS BIGINT) AS empty_word,
       CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
       CAST(count(*) FILTER (WHERE occurrences IS NULL) AS BIGINT) AS null_occurrences,
       CAST(count(*) FILTER (WHERE occurrences <= 0) AS BIGINT) AS nonpositive_occurrences,
       CAST(count(*) FILTER (WHERE pages > occurrences) AS BIGINT) AS pages_over_occurrences,
       CAST(count(*) FILTER (WHERE books > pages) AS BIGINT) AS books_over_pages
FROM fivegram_rows GROUP BY file_id
