-- The 20 heaviest terms of each shared topic. (DuckDB)
WITH cells AS (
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
)
SELECT * FROM cells WHERE rank <= 20
