WITH active AS (
    SELECT DISTINCT user__id, CAST(created_at AS DATE) AS active_on
    FROM posts WHERE user__id IS NOT NULL AND created_at IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY)) AS DATE) AS activity_date
    FROM active
)
SELECT activity_date,
       count(DISTINCT user__id) FILTER (active_on = activity_date) AS n_users_1d,
       count(DISTINCT user__id) FILTER (active_on > activity_date - 7) AS n_users_7d,
       count(DISTINCT user__id) AS n_users_30d
FROM calendar LEFT JOIN active ON active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
