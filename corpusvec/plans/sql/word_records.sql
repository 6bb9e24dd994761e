-- One (word, occurrences) record per 1-gram row whose normalised word survives.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
)
SELECT word, occurrences
FROM (SELECT nullif(regexp_replace(lower(ngram), '[^a-z]', '', 'g'), '') AS word, occurrences FROM onegram_rows) r
WHERE word IS NOT NULL AND word NOT IN (SELECT w FROM sw)
