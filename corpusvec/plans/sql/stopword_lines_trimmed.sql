-- Stopword lines with leading/trailing characters <= U+0020 removed, each once per list.
SELECT DISTINCT list_name, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
FROM stopword_lines
