-- The comments that the incremental load takes, with the greatest id among their parents.
SELECT *
FROM comment_records
JOIN (SELECT run_no, repo_id, number AS issue_number, max(id) AS _issues_id FROM fetched_issues GROUP BY ALL)
     USING (run_no, repo_id, issue_number)
WHERE id IS NOT NULL
