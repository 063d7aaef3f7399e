-- The index that holds the latest load of each record under its id. (DuckDB)
SELECT id AS doc_id, bib_id, titles, subjects, notes
FROM stored_bibs
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, bib_id DESC) = 1
