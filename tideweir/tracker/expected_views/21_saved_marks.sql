-- The greatest saved cursor of each repository.
SELECT repo_id, max(cursor_at) AS cursor_at FROM saved_cursors GROUP BY repo_id
