WITH parents AS (SELECT * FROM issue_versions WHERE number IS NOT NULL),
winners AS (
    (SELECT 'issues' AS table_name, id, repo_id, doc, run_no FROM parents
     QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC, updated_at DESC, fetch_seq DESC) = 1)
    UNION ALL
    (SELECT 'issue_comments', id, repo_id, doc, run_no
     FROM comment_records
     SEMI JOIN (SELECT run_no, repo_id, number AS issue_number FROM parents) USING (run_no, repo_id, issue_number)
     WHERE id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC, fetch_seq DESC) = 1)
),
earlier AS (
    SELECT 'issues' AS table_name, id, repo_id, user__id, body, updated_at FROM issues
    UNION ALL
    SELECT 'issue_comments', id, repo_id, user__id, body, updated_at FROM issue_comments
)
SELECT table_name, id, repo_id, json_integer(doc, '$.user.id') AS user__id, json_text(doc, '$.body') AS body,
       json_time(doc, '$.updated_at') AS updated_at, run_no AS loaded_run
FROM winners
UNION ALL
SELECT *, NULL FROM earlier ANTI JOIN winners USING (table_name, id)
