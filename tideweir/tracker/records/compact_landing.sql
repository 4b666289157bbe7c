SELECT min(fetch_seq) AS first_seq, max(fetch_seq) AS last_seq, repo_id, issue_number, payload,
       min(run_no) AS first_run, max(run_no) AS last_run, count(DISTINCT fetch_seq) AS n_deliveries
FROM comment_payloads
GROUP BY repo_id, issue_number, payload
