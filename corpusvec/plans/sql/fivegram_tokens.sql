-- Distinct 5-grams split on spaces, each piece normalised, empty pieces dropped.
SELECT DISTINCT ngram,
       list_filter(list_transform(string_split(ngram, ' '), lambda x: nullif(regexp_replace(lower(x), '[^a-z]', '', 'g'), '')), lambda x: x IS NOT NULL) AS tokens
FROM fivegram_rows WHERE ngram IS NOT NULL
