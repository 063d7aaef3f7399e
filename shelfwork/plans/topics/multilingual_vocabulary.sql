-- The 1,000 most frequent whole words of each language. (DuckDB)
WITH tokens AS (
    SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}]+')) AS term
    FROM documents
)
SELECT
    lang,
    CAST(row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, term) - 1 AS INTEGER)
        AS term_id,
    term,
    count(*) AS occurrences,
    count(DISTINCT doc_id) AS documents
FROM tokens
WHERE term NOT IN (SELECT term FROM stop_terms WHERE list_name = 'english')
GROUP BY lang, term
HAVING count(DISTINCT doc_id) >= 2
QUALIFY term_id < 1000
