-- Each topic's weight by library and by decade. (DuckDB)
WITH usable AS (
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
    FROM (SELECT * REPLACE (list_resize(mixture, 100, 0) AS mixture) FROM usable)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY mixture_id ORDER BY weight DESC, topic DESC) AS place
    FROM weights
),
grouped AS (
    SELECT 'library' AS dimension, library_code AS member, * FROM placed
    UNION ALL
    SELECT 'decade', CAST(CAST(floor(pub_year / 10) * 10 AS BIGINT) AS VARCHAR), * FROM placed
)
SELECT
    dimension,
    member,
    topic,
    count(*) AS records,
    avg(weight) AS mean_weight,
    count(*) FILTER (WHERE place = 1) AS led
FROM grouped
GROUP BY dimension, member, topic
