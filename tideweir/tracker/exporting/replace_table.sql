SELECT id, repo_id, number, title, updated_at, 'rest_api_data' AS dataset_name FROM issues WHERE state = 'open'
