SELECT id, repo_id, number, state, title, updated_at FROM issues WHERE state = 'open'
