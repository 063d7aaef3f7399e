-- Each manifest line's state and fields. (DuckDB)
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
)
SELECT * FROM lines
