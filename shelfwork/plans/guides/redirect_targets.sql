-- Where each redirecting url ends up. (DuckDB)
WITH RECURSIVE attempts AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at, request_id) AS attempt
    FROM (SELECT DISTINCT * FROM web_responses)
    QUALIFY attempt <= 6
),
answers AS (
    SELECT url, status, CASE WHEN status IN (301, 302, 303, 307, 308) THEN redirect_to END AS next
    FROM attempts
    WHERE status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY url)
),
walks AS (
    SELECT url, next AS here, [url] AS seen FROM answers WHERE next IS NOT NULL
    UNION ALL
    SELECT walks.url, answers.next, list_append(seen, here)
    FROM walks JOIN answers ON answers.url = here
    WHERE answers.next IS NOT NULL AND NOT list_contains(seen, here)
),
ends AS (
    SELECT url, CASE WHEN NOT list_contains(seen, here) THEN here END AS final_url, seen
    FROM walks
    QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY url)
)
SELECT
    ends.url,
    CASE
        WHEN final_url IS NULL THEN 'loop'
        WHEN status IS NULL THEN 'unknown'
        WHEN status = 200 THEN 'found'
        ELSE 'broken'
    END AS outcome,
    final_url,
    CASE WHEN final_url IS NOT NULL THEN CAST(len(seen) AS INTEGER) END AS hops,
    status AS final_status
FROM ends LEFT JOIN answers ON answers.url = final_url
