-- Normalised stopwords per list, empties dropped, each once.
SELECT DISTINCT list_name, word
FROM (SELECT list_name, nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS word FROM stopword_lines) s
WHERE word IS NOT NULL
