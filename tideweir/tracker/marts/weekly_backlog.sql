WITH used AS (
    SELECT repo_id, date_trunc('week', created_at) AS opened, date_trunc('week', closed_at) AS closed
    FROM issues
    WHERE created_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= created_at)
),
calendar AS (
    SELECT repo_id, unnest(generate_series(min(opened), max(greatest(opened, closed)), INTERVAL 7 DAY)) AS monday
    FROM used GROUP BY repo_id
)
SELECT repo_id, CAST(monday AS DATE) AS week_start,
       count(*) FILTER (opened = monday) AS n_opened, count(*) FILTER (closed = monday) AS n_closed,
       count(*) FILTER (opened <= monday) - count(*) FILTER (closed <= monday) AS n_backlog
FROM calendar JOIN used USING (repo_id)
GROUP BY ALL
