-- Each accepted manifest line with the outcome of its fetch. (DuckDB)
WITH objects AS (
    SELECT *, CASE WHEN json_valid(json_text) THEN json_text ELSE 'null' END AS object
    FROM manifest_lines
),
states AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(coalesce(json_text, ''), '[[:space:]]*') THEN 'blank'
            WHEN json_type(object) = 'OBJECT' AND list_bool_and(list_transform(
                ['guide_id', 'page_id'],
                lambda name: (object ->> name) IS NULL OR (
                    json_type(object -> name) IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(object ->> name AS BIGINT) IS NOT NULL
                )
            )) THEN 'accepted'
            ELSE 'rejected'
        END AS state
    FROM objects
),
lines AS (
    SELECT
        line_id,
        state,
        CAST(accepted ->> 'guide_id' AS BIGINT) AS guide_id,
        accepted ->> 'guide_name' AS guide_name,
        CAST(accepted ->> 'page_id' AS BIGINT) AS page_id,
        accepted ->> 'page_name' AS page_name,
        accepted ->> 'url' AS url
    FROM (SELECT *, CASE WHEN state = 'accepted' THEN object END AS accepted FROM states)
),
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at, request_id) AS attempt
    FROM (SELECT DISTINCT * FROM web_responses)
    QUALIFY attempt <= 6
),
outcomes AS (
    SELECT *
    FROM attempts
    QUALIFY attempt = coalesce(
        min(attempt) FILTER (WHERE status IS NOT NULL) OVER (PARTITION BY url),
        max(attempt) OVER (PARTITION BY url)
    )
)
SELECT
    lines.* EXCLUDE (state),
    CAST(coalesce(attempt, 0) AS INTEGER) AS attempts,
    status,
    CASE WHEN status = 200 THEN body END AS content,
    CASE WHEN status IS NULL THEN failure END AS error
FROM lines LEFT JOIN outcomes ON outcomes.url = lines.url
WHERE state = 'accepted'
