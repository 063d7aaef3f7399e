-- The harvest's errors by set and code. (DuckDB)
WITH errors AS (
    SELECT
        oai_error.set_id AS set_id,
        oai_error.code AS code,
        count(*) AS errors,
        min(harvested_at) AS first_at,
        max(harvested_at) AS last_at,
        first(oai_error.message ORDER BY harvested_at DESC, envelope_id DESC) AS last_message
    FROM (SELECT DISTINCT * FROM oai_envelopes)
    WHERE oai_error IS NOT NULL
    GROUP BY oai_error.set_id, oai_error.code
)
SELECT
    *,
    EXISTS (
        SELECT 1
        FROM oai_envelopes
        WHERE oai_record.set_id = errors.set_id AND harvested_at > errors.last_at
    ) AS recovered
FROM errors
