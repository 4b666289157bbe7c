WITH winners AS (
    SELECT id, repo_id, json_text(item, '$.state') AS state, json_text(item, '$.title') AS title, updated_at
    FROM replayed_issues
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, response_id DESC, pos DESC, repo_id DESC) = 1
),
final_issues AS (
    FROM winners UNION ALL SELECT id, repo_id, state, title, updated_at FROM issues ANTI JOIN winners USING (id)
),
final_comments AS (
    SELECT _issues_id, json_time(item, '$.created_at') AS created_at FROM replayed_comments
    UNION ALL
    SELECT _issues_id, created_at FROM issue_comments ANTI JOIN replayed_comments USING (id)
)
SELECT final_issues.*, count(_issues_id) AS n_comments, max(created_at) AS last_comment_at
FROM final_issues LEFT JOIN final_comments ON _issues_id = id
GROUP BY ALL
