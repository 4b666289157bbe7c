WITH final_issues AS (
    SELECT repo_id
    FROM (SELECT id, repo_id, run_no, updated_at, fetch_seq FROM fetched_issues
          UNION ALL BY NAME SELECT id, repo_id FROM issues)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC NULLS LAST, updated_at DESC, fetch_seq DESC) = 1
),
final_comments AS (
    SELECT repo_id
    FROM (SELECT id, repo_id, run_no, fetch_seq FROM fetched_comments
          UNION ALL BY NAME SELECT id, repo_id FROM issue_comments)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC NULLS LAST, fetch_seq DESC) = 1
)
SELECT repo_id, greatest(coalesce(cursor_at, TIMESTAMP '2024-06-08'), peak) AS cursor_at,
       coalesce(n_issues, 0) AS n_issues, coalesce(n_comments, 0) AS n_comments
FROM repositories
LEFT JOIN saved_marks USING (repo_id)
LEFT JOIN (SELECT repo_id, max(updated_at) AS peak FROM fetched_issues GROUP BY ALL) USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n_issues FROM final_issues GROUP BY ALL) USING (repo_id)
LEFT JOIN (SELECT repo_id, count(*) AS n_comments FROM final_comments GROUP BY ALL) USING (repo_id)
