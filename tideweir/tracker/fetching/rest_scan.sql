SELECT repo_id, page_no, pos, id, json_text(item, '$.state') AS state, json_text(item, '$.title') AS title
FROM page_items
WHERE resource_name = 'issues' AND issue_number IS NULL AND outcome = 'complete' AND is_walked
