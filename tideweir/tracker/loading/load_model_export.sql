WITH raw_issues AS (
    SELECT repo_id, number AS issue_number, updated_at
    FROM issue_versions
    WHERE number IS NOT NULL AND state = 'open' AND updated_at >= TIMESTAMP '2024-06-08'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetch_seq DESC) = 1
),
raw_comments AS (
    SELECT repo_id, json_integer(doc, '$.user.id') AS user_id
    FROM comment_records SEMI JOIN raw_issues USING (repo_id, issue_number)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1
)
SELECT repo_id, repo_name,
       (SELECT count(*) FROM raw_issues WHERE repo_id = repo.repo_id) AS n_issues,
       (SELECT count(*) FROM raw_comments WHERE repo_id = repo.repo_id) AS n_comments,
       (SELECT count(DISTINCT user_id) FROM raw_comments WHERE repo_id = repo.repo_id) AS n_commenters,
       (SELECT max(updated_at) FROM raw_issues WHERE repo_id = repo.repo_id) AS last_updated_at
FROM repositories AS repo
