-- How often each shared topic's terms occur together in the catalog. (DuckDB)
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
held AS (SELECT DISTINCT bib_id, term FROM tokens),
ranked AS (
    SELECT topic, rank, term, count(bib_id) AS holders
    FROM cells LEFT JOIN held USING (term)
    WHERE rank <= 20
    GROUP BY topic, rank, term
),
together AS (
    SELECT a.term AS term_a, b.term AS term_b, count(*) AS records
    FROM held AS a JOIN held AS b USING (bib_id)
    GROUP BY a.term, b.term
),
scores AS (
    SELECT
        a.topic,
        count(*) AS pairs,
        avg(ln((coalesce(records, 0) + 1) / a.holders)) AS coherence
    FROM ranked AS a
    JOIN ranked AS b ON a.topic = b.topic AND a.rank < b.rank
    LEFT JOIN together ON term_a = a.term AND term_b = b.term
    WHERE a.holders > 0
    GROUP BY a.topic
)
SELECT
    topic,
    coalesce(pairs, 0) AS pairs,
    coherence,
    count(*) FILTER (WHERE holders = 0) AS unseen_terms
FROM range(100) AS topics (topic)
LEFT JOIN ranked USING (topic)
LEFT JOIN scores USING (topic)
GROUP BY ALL
