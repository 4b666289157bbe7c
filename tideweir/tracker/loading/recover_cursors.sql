WITH found AS (
    SELECT repo_id, cursor_at AS saved_cursor_at, stored_high_at,
           coalesce(stored_high_at, TIMESTAMP '2024-06-08') AS limit_at
    FROM repositories
    LEFT JOIN saved_marks USING (repo_id)
    LEFT JOIN (SELECT repo_id, max(updated_at) AS stored_high_at FROM issues GROUP BY ALL) USING (repo_id)
)
SELECT repo_id, saved_cursor_at, stored_high_at,
       CASE WHEN saved_cursor_at <= limit_at THEN saved_cursor_at ELSE limit_at END AS cursor_at,
       CASE WHEN saved_cursor_at <= limit_at THEN 'kept'
            WHEN saved_cursor_at > limit_at THEN 'rewound'
            WHEN stored_high_at IS NOT NULL THEN 'rebuilt'
            ELSE 'initial' END AS cursor_action
FROM found
