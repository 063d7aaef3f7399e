-- The 1,000 most frequent terms of the stored catalog. (DuckDB)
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
),
vocabulary AS (
    SELECT
        CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INTEGER) AS term_id,
        term,
        count(*) AS occurrences,
        count(DISTINCT bib_id) AS records
    FROM tokens
    GROUP BY term
    QUALIFY term_id < 1000
)
SELECT * FROM vocabulary
