SELECT fetch_seq, repo_id, id, updated_at, cursor_at
FROM issue_versions JOIN saved_marks USING (repo_id)
WHERE updated_at >= cursor_at
