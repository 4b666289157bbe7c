SELECT resource_name, fetch_seq, run_no, repo_id,
       CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'not_json'
            WHEN doc IS NULL THEN 'not_object'
            WHEN id IS NULL THEN 'bad_key'
            WHEN resource_name = 'issues' AND updated_at IS NULL THEN 'bad_cursor'
            WHEN resource_name = 'issues' AND number IS NULL THEN 'bad_path_field'
       END AS reason,
       payload
FROM all_records
WHERE reason IS NOT NULL
