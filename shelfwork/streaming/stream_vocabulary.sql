-- The catalog vocabulary, with first sightings and what the shared model knows. (DuckDB)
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
    term,
    count(*) AS occurrences,
    count(DISTINCT bib_id) AS records,
    min(loaded_at) AS first_seen_at,
    term IN (SELECT term FROM saved_model) AS in_saved_model
FROM tokens JOIN stored_bibs USING (bib_id)
GROUP BY term
ORDER BY occurrences DESC, term
LIMIT 1000
