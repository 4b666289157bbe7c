WITH loaded AS (
    SELECT id, _issues_id, repo_id, json_integer(doc, '$.user.id') AS user__id, json_text(doc, '$.body') AS body,
           json_time(doc, '$.updated_at') AS updated_at, run_no AS loaded_run
    FROM fetched_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC, fetch_seq DESC) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT id, _issues_id, repo_id, user__id, body, updated_at, NULL FROM issue_comments ANTI JOIN loaded USING (id)
