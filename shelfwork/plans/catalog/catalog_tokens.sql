-- Each stored record's text and its words without stop words. (DuckDB)
WITH texts AS (
    SELECT
        bib_id,
        coalesce(array_to_string(list_concat(titles, subjects, notes), ' '), '') AS all_text,
        regexp_extract_all(lower(all_text), '[a-z0-9_]+') AS words,
        (SELECT list(term) FROM stop_terms WHERE list_name IN ('english', 'catalog')) AS stop_words
    FROM stored_bibs
)
SELECT
    bib_id,
    all_text,
    len(words) AS word_count,
    list_filter(words, lambda word: list_contains(stop_words, word) IS NOT TRUE) AS stop_removed
FROM texts
