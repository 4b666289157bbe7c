WITH levels AS (
    SELECT *, unnest(['repository', 'owner', 'all']) AS rollup_level,
           unnest([CAST(repo_id AS VARCHAR), coalesce(owner_login, '(unknown)'), 'all']) AS group_key
    FROM posts LEFT JOIN repositories USING (repo_id)
    WHERE created_at IS NOT NULL
)
SELECT rollup_level, group_key, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       count(*) FILTER (is_issue) AS n_issues, count(*) FILTER (NOT is_issue) AS n_comments,
       count(DISTINCT user__id) AS n_users
FROM levels
GROUP BY ALL
