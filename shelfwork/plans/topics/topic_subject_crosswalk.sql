-- The five commonest subjects of the records that each topic explains best. (DuckDB)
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
cells AS (
    SELECT
        topic,
        CAST(row_number() OVER (PARTITION BY topic ORDER BY raw DESC, term_id) AS INTEGER) AS rank,
        term_id,
        term,
        raw / sum(raw) OVER (PARTITION BY topic) AS weight
    FROM (
        SELECT
            term_id,
            term,
            CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS topic,
            unnest(weights) AS raw
        FROM saved_model
    )
),
record_subjects AS (
    SELECT DISTINCT
        bib_id,
        trim(regexp_replace(
            regexp_replace(lower(raw), '[[:punct:]]', '', 'g'), '[[:space:]]+', ' ', 'g'
        ), ' ') AS subject
    FROM (SELECT bib_id, unnest(subjects) AS raw FROM stored_bibs)
    WHERE subject <> ''
),
best AS (
    SELECT bib_id, topic
    FROM tokens JOIN cells USING (term)
    GROUP BY bib_id, topic
    QUALIFY row_number() OVER (
        PARTITION BY bib_id ORDER BY round(sum(ln(weight)), 9) DESC, topic DESC
    ) = 1
),
assigned AS (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_records FROM best)
SELECT
    topic,
    CAST(row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, subject) AS INTEGER) AS rank,
    subject,
    count(*) AS records,
    topic_records
FROM assigned JOIN record_subjects USING (bib_id)
GROUP BY topic, subject, topic_records
QUALIFY rank <= 5
