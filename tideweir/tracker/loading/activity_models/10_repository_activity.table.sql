-- One row per repository: how much the load brought in, and how recent it is.
WITH issue_counts AS (
    SELECT repo_id, count(*) AS n_issues, max(updated_at) AS last_updated_at
    FROM issues
    GROUP BY repo_id
),
comment_counts AS (
    SELECT repo_id, count(*) AS n_comments, count(DISTINCT user__id) AS n_commenters
    FROM issue_comments
    GROUP BY repo_id
)
SELECT repo_id,
       repo_name,
       coalesce(n_issues, 0) AS n_issues,
       coalesce(n_comments, 0) AS n_comments,
       coalesce(n_commenters, 0) AS n_commenters,
       last_updated_at
FROM repositories
LEFT JOIN issue_counts USING (repo_id)
LEFT JOIN comment_counts USING (repo_id)
