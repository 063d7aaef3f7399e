-- Each stored record's counts over the catalog vocabulary. (DuckDB)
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
),
counted AS (
    SELECT
        bib_id,
        list(term_id ORDER BY term_id) AS term_ids,
        list(uses ORDER BY term_id) AS counts
    FROM (
        SELECT bib_id, term_id, CAST(count(*) AS INTEGER) AS uses
        FROM tokens JOIN vocabulary USING (term)
        GROUP BY bib_id, term_id
    )
    GROUP BY bib_id
)
SELECT bib_id, coalesce(term_ids, []) AS term_ids, coalesce(counts, []) AS counts
FROM stored_bibs LEFT JOIN counted USING (bib_id)
