-- The landed records of all resources.
SELECT 'issues' AS resource_name, * FROM issue_records
UNION ALL BY NAME SELECT 'issue_comments' AS resource_name, * FROM comment_records
UNION ALL BY NAME SELECT 'pulls' AS resource_name, * FROM pull_records
