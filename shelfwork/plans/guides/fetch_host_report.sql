-- How each host answered the crawl. (DuckDB)
SELECT
    CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/:?#]*)', 1)) END AS host,
    count(*) AS attempts,
    count(DISTINCT url) AS urls,
    count(*) FILTER (WHERE status = 200) AS served,
    count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirected,
    count(*) FILTER (WHERE status IS NULL) AS unconnected,
    attempts - served - redirected - unconnected AS refused,
    avg(elapsed_ms) AS mean_ms
FROM (SELECT DISTINCT * FROM web_responses)
GROUP BY host
