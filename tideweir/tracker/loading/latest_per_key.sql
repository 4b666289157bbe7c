SELECT id, fetch_seq, repo_id, state, title, updated_at, count(*) OVER (PARTITION BY id) AS n_deliveries
FROM issue_versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetch_seq DESC) = 1
