WITH parents AS (
    SELECT DISTINCT repo_id, id AS _issues_id, number AS issue_number
    FROM page_items
    WHERE resource_name = 'issues' AND id IS NOT NULL
)
SELECT repo_id, _issues_id, issue_number AS _issues_number, page_no, pos, id, json_text(item, '$.body') AS body
FROM page_items JOIN parents USING (repo_id, issue_number)
WHERE resource_name = 'issue_comments' AND outcome = 'complete' AND is_walked
