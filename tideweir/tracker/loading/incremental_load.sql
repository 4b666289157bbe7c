WITH loaded AS (
    SELECT id, repo_id, number, state, title, json_text(doc, '$.user.login') AS user__login, updated_at,
           run_no AS loaded_run
    FROM fetched_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC, updated_at DESC, fetch_seq DESC) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT id, repo_id, number, state, title, user__login, updated_at, NULL FROM issues ANTI JOIN loaded USING (id)
