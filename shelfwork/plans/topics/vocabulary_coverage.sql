-- How much of each library's text the shared model knows. (DuckDB)
WITH texts AS (
    SELECT *, coalesce(array_to_string(list_concat(titles, subjects, notes), ' '), '') AS all_text
    FROM stored_bibs
),
tokens AS (
    SELECT bib_id, term
    FROM (
        SELECT bib_id, unnest(regexp_extract_all(lower(all_text), '[a-z0-9_]+')) AS term FROM texts
    )
    WHERE term NOT IN (SELECT term FROM stop_terms WHERE list_name IN ('english', 'catalog'))
)
SELECT
    library_code,
    count(DISTINCT bib_id) AS records,
    count(term) AS tokens,
    count(term_id) AS known_tokens,
    count(DISTINCT term) FILTER (WHERE term_id IS NULL) AS unknown_terms,
    records - count(DISTINCT bib_id) FILTER (WHERE term_id IS NOT NULL) AS untaggable,
    count(term_id) / nullif(count(term), 0) AS coverage
FROM stored_bibs LEFT JOIN tokens USING (bib_id) LEFT JOIN saved_model USING (term)
GROUP BY library_code
