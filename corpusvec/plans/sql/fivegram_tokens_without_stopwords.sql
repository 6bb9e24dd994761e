-- Distinct 5-grams as normalised tokens with stopwords removed, order and repeats kept.
WITH sw AS (
    SELECT DISTINCT w FROM (
        SELECT nullif(regexp_replace(lower(line), '[^a-z]', '', 'g'), '') AS w FROM stopword_lines WHERE list_name = 'project_custom'
    ) s WHERE w IS NOT NULL
),
ng AS (SELECT DISTINCT ngram FROM fivegram_rows WHERE ngram IS NOT NULL),
pieces AS (
    SELECT ngram, unnest(string_split(ngram, ' ')) AS piece,
           unnest(generate_series(1, len(string_split(ngram, ' ')))) AS pos
    FROM ng
),
toks AS (SELECT ngram, pos, nullif(regexp_replace(lower(piece), '[^a-z]', '', 'g'), '') AS t FROM pieces),
agg AS (
    SELECT ngram, list(t ORDER BY pos) AS tokens FROM toks
    WHERE t IS NOT NULL AND t NOT IN (SELECT w FROM sw) GROUP BY ngram
)
SELECT ng.ngram, COALESCE(agg.tokens, CAST([] AS VARCHAR[])) AS tokens
FROM ng LEFT JOIN agg ON ng.ngram = agg.ngram
