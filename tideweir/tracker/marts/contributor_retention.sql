WITH active AS (
    SELECT repo_id, user__id, created_at,
           CAST(date_trunc('month', min(created_at) OVER (PARTITION BY repo_id, user__id)) AS DATE) AS cohort_month
    FROM posts
    WHERE user__id IS NOT NULL AND created_at IS NOT NULL AND user__type IS DISTINCT FROM 'Bot'
),
cohorts AS (SELECT cohort_month, count(DISTINCT (repo_id, user__id)) AS cohort_size FROM active GROUP BY ALL),
counted AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, created_at) AS INTEGER) AS months_since,
           count(DISTINCT (repo_id, user__id)) AS n_active
    FROM active GROUP BY ALL
)
SELECT *, n_active / cohort_size AS retention FROM counted JOIN cohorts USING (cohort_month)
