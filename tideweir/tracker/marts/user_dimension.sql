SELECT user__id AS user_id,
       first(user__login ORDER BY updated_at DESC NULLS LAST, user__login) FILTER (user__login IS NOT NULL)
           AS current_login,
       count(DISTINCT user__login) AS n_logins, count(*) FILTER (user__type = 'Bot') > 0 AS is_bot,
       count(*) FILTER (is_issue) AS n_issues, count(*) FILTER (NOT is_issue) AS n_comments,
       count(DISTINCT repo_id) AS n_repos, min(created_at) AS first_seen_at
FROM posts
WHERE user__id IS NOT NULL
GROUP BY user__id
