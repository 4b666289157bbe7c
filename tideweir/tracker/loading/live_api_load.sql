WITH winners AS (
    SELECT repo_id FROM replayed_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, response_id DESC, pos DESC, repo_id DESC) = 1
)
SELECT repo_id, coalesce(greatest(cursor_at, peak), TIMESTAMP '2024-06-08') AS cursor_at,
       coalesce(n_issues, 0) AS n_issues, coalesce(n_comments, 0) AS n_comments
FROM repositories
LEFT JOIN saved_marks USING (repo_id)
LEFT JOIN (SELECT repo_id, max(updated_at) AS peak FROM replayed_issues GROUP BY ALL) USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n_issues FROM winners GROUP BY ALL) USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n_comments FROM replayed_comments GROUP BY ALL) USING (repo_id)
