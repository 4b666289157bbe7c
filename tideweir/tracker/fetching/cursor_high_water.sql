WITH visits AS (
    SELECT repo_id, unnest((SELECT list(DISTINCT run_no) FROM issue_payloads)) AS run_no,
           coalesce(cursor_at, TIMESTAMP '2024-06-08') AS first_value
    FROM repositories LEFT JOIN saved_marks USING (repo_id)
)
SELECT repo_id, visits.run_no,
       greatest(first_value, max(updated_at) FILTER (offer.run_no < visits.run_no)) AS start_value,
       greatest(first_value, max(updated_at) FILTER (offer.run_no <= visits.run_no)) AS end_value,
       count(DISTINCT id) FILTER (offer.run_no = visits.run_no AND updated_at = offer.start_value) AS n_on_boundary
FROM visits LEFT JOIN offered_issues AS offer USING (repo_id)
GROUP BY repo_id, visits.run_no, first_value
