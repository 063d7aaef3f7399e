-- Four labelled tags for each received mixture. (DuckDB)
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
weights AS (
    SELECT
        * EXCLUDE (mixture),
        CAST(generate_subscripts(mixture, 1) - 1 AS INTEGER) AS topic,
        unnest(mixture) AS weight
    FROM usable
),
tagged AS (
    SELECT
        mixture_id,
        list(
            {'cluster_id': topic, 'score': CAST(weight AS FLOAT), 'value': label}
            ORDER BY weight DESC, topic DESC
        ) AS tags
    FROM weights JOIN labels USING (topic)
    GROUP BY mixture_id
)
SELECT
    mixture_id,
    id,
    tags[1] AS topic_3,
    tags[2] AS topic_2,
    tags[3] AS topic_1,
    tags[4] AS topic_0
FROM received_mixtures LEFT JOIN tagged USING (mixture_id)
