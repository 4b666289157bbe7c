WITH bases AS (
    SELECT repo_id, CASE WHEN ends_with(base_url, '/') THEN base_url ELSE base_url || '/' END AS base FROM repositories
)
SELECT repo_id, 'issues' AS resource_name, CAST(NULL AS BIGINT) AS issue_number,
       base || 'issues?per_page=100&sort=updated&direction=desc&state=open&since='
            || replace(strftime(coalesce(cursor_at, TIMESTAMP '2024-06-08'), '%Y-%m-%dT%H:%M:%SZ'), ':', '%3A') AS url
FROM bases LEFT JOIN saved_marks USING (repo_id)
UNION
SELECT repo_id, 'issue_comments', number, base || 'issues/' || number || '/comments?per_page=100'
FROM issues JOIN bases USING (repo_id)
WHERE state = 'open'
