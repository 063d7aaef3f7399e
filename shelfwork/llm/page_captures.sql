-- What the archives must give back, worked out from the pages themselves.
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_id
    FROM pages
),
typed AS (
    SELECT *, payload_bytes >= 1000 AND page_id < stored_id AS is_revisit FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN stored_id END AS refers_to,
    'GET' AS request_method
FROM typed
