WITH threads AS (
    SELECT *, (SELECT count(*) FROM issue_comments WHERE _issues_id = issues.id) AS n
    FROM issues
    WHERE pull_request__url IS NULL AND created_at IS NOT NULL
)
SELECT repo_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start, count(*) AS n_issues,
       count(*) FILTER (state = 'open') AS n_open, CAST(sum(n) AS BIGINT) AS n_comments,
       count(*) FILTER (n = 0) AS n_unanswered
FROM threads
GROUP BY ALL
