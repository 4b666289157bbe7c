WITH known AS (SELECT id, updated_at FROM issues UNION ALL SELECT id, updated_at FROM fetched_issues)
SELECT fetch_seq, run_no, repo_id, id, updated_at, start_value AS cursor_at,
       NOT EXISTS (FROM known WHERE known.id = late.id AND known.updated_at >= late.updated_at) AS is_lost
FROM offered_issues AS late
WHERE updated_at < start_value
