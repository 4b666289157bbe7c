SELECT id, repo_id, 'rest_api_data' AS dataset_name, DATE '2024-07-08' AS snapshot_date FROM issues
