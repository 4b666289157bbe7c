SELECT id, repo_id, number, state, title, updated_at FROM issues WHERE updated_at >= DATE '2024-07-08' - INTERVAL 30 DAY
