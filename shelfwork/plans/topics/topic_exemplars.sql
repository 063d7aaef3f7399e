-- The ten records with the greatest weight in each topic. (DuckDB)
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
),
labels AS (
    SELECT topic, string_agg(term, ' ' ORDER BY rank) AS label
    FROM cells
    WHERE rank <= 20
    GROUP BY topic
),
usable AS (
    SELECT *
    FROM received_mixtures
    WHERE len(mixture) <= 100
        AND len(list_filter(mixture, lambda w: isfinite(w) AND w >= 0)) = len(mixture)
        AND list_max(mixture) > 0
),
latest AS (
    SELECT *
    FROM usable
    WHERE id IS NOT NULL
    QUALIFY mixture_id = max(mixture_id) OVER (PARTITION BY library_code, id)
),
weights AS (
    SELECT
        * EXCLUDE (mixture),
        CAST(generate_subscripts(mixture, 1) - 1 AS INTEGER) AS topic,
        unnest(mixture) AS weight
    FROM latest
)
SELECT
    topic,
    CAST(row_number() OVER (PARTITION BY topic ORDER BY weight DESC, mixture_id) AS INTEGER)
        AS rank,
    mixture_id,
    library_code,
    id,
    weight,
    label
FROM weights JOIN labels USING (topic)
WHERE weight > 0
QUALIFY rank <= 10
