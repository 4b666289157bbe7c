WITH durations AS (
    SELECT repo_id, pull_request__url IS NOT NULL AS is_pull_request,
           (epoch_us(closed_at) - epoch_us(created_at)) // 1000000 AS duration
    FROM issues
    WHERE state = 'closed' AND closed_at >= created_at
)
SELECT repo_id, is_pull_request, count(*) AS n_closed, avg(duration) AS mean_seconds,
       list(duration ORDER BY duration)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(duration ORDER BY duration)[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM durations
GROUP BY repo_id, is_pull_request
