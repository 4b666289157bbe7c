-- One version per issue and instant: the last fetched.
SELECT * FROM issue_versions QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY fetch_seq DESC) = 1
