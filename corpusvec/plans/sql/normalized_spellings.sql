-- Distinct raw 1-gram spellings and the word each normalises to.
SELECT raw, nullif(regexp_replace(lower(raw), '[^a-z]', '', 'g'), '') AS word
FROM (SELECT DISTINCT ngram AS raw FROM onegram_rows WHERE ngram IS NOT NULL) d
