-- The open issues, without pull requests.
SELECT id, repo_id, created_at
FROM issues
WHERE state = 'open' AND pull_request__url IS NULL
