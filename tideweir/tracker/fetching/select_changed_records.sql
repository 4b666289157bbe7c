SELECT fetch_seq, repo_id, id, updated_at, coalesce(cursor_at, TIMESTAMP '2024-06-08') AS start_value,
       cursor_at IS NULL AS from_lookback
FROM issue_versions LEFT JOIN saved_marks USING (repo_id)
WHERE state = 'open' AND updated_at >= coalesce(cursor_at, TIMESTAMP '2024-06-08')
