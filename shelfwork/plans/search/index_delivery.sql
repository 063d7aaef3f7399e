-- Each stored record's receipt, from the first of up to six distinct replies that is final.
WITH attempts AS (
    SELECT
        bib_id,
        CASE WHEN request_status = 200 THEN item_status ELSE request_status END AS status,
        error,
        row_number() OVER (PARTITION BY bib_id ORDER BY replied_at, reply_id) AS attempts,
        coalesce(status NOT IN (408, 429, 500, 502, 503, 504), false) AS is_final
    FROM (SELECT DISTINCT * FROM index_replies)
    QUALIFY attempts <= 6
),
deciding AS (
    SELECT * FROM attempts
    QUALIFY attempts = coalesce(
        min(attempts) FILTER (WHERE is_final) OVER (PARTITION BY bib_id),
        max(attempts) OVER (PARTITION BY bib_id)
    )
)
SELECT
    CAST(bib_id AS VARCHAR) AS doc_id,
    CASE
        WHEN status BETWEEN 200 AND 299 THEN 'delivered'
        WHEN is_final THEN 'rejected'
        ELSE 'failed'
    END AS outcome,
    status,
    CAST(coalesce(attempts, 0) AS INTEGER) AS attempts,
    CASE WHEN outcome <> 'delivered' THEN error END AS error
FROM stored_bibs LEFT JOIN deciding USING (bib_id)
