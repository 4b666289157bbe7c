-- The usable issues of the repositories whose listings are all in the recording.
WITH requests AS (
    SELECT repo_id, base_url || CASE WHEN ends_with(base_url, '/') THEN '' ELSE '/' END AS base,
           strftime(coalesce(cursor_at, TIMESTAMP '2024-06-08'), '%Y-%m-%dT%H%%3A%M%%3A%SZ') AS since
    FROM repositories LEFT JOIN saved_marks USING (repo_id)
),
listed AS (
    SELECT *, base || 'issues/' || number || '/comments?per_page=100' AS comments_url
    FROM requests
    JOIN whole_listings ON first_url = base || 'issues?per_page=100&sort=updated&direction=desc&state=open&since=' || since
    WHERE id IS NOT NULL AND number IS NOT NULL AND updated_at IS NOT NULL
)
SELECT * FROM listed
QUALIFY bool_and(comments_url IN (SELECT first_url FROM whole_listings)) OVER (PARTITION BY repo_id)
