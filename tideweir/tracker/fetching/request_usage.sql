WITH requests AS (
    SELECT *, lag(response_id) OVER tries AS predecessor,
           lag(requested_at + to_milliseconds(elapsed_ms) + to_seconds(retry_after)) OVER tries AS allowed_at
    FROM (SELECT DISTINCT * FROM api_pages)
    WINDOW tries AS (PARTITION BY repo_id, url ORDER BY response_id)
)
SELECT regexp_extract(url, '://([^/]*)', 1) AS host, date_trunc('hour', requested_at) AS hour_start,
       count(*) AS n_requests,
       count(*) FILTER (http_status IN (403, 429)) AS n_throttled,
       count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 403, 429)) AS n_failed,
       count(predecessor) AS n_retries,
       count(*) FILTER (requested_at < allowed_at) AS n_early_retries,
       CAST(sum(elapsed_ms) AS BIGINT) AS total_elapsed_ms
FROM requests
GROUP BY ALL
