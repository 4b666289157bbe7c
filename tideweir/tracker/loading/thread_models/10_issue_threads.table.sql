-- One row per issue, with the size and the latest post of its discussion.
WITH discussions AS (
    SELECT _issues_id AS id, count(*) AS n_comments, max(created_at) AS last_comment_at
    FROM issue_comments
    GROUP BY _issues_id
)
SELECT id, repo_id, state, title, updated_at, coalesce(n_comments, 0) AS n_comments, last_comment_at
FROM issues
LEFT JOIN discussions USING (id)
