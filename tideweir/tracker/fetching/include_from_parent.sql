SELECT fetch_seq, child.id, parent.id AS _issues_id, parent.state AS _issues_state
FROM comment_records AS child
JOIN issues AS parent ON parent.repo_id = child.repo_id AND parent.number = child.issue_number
WHERE child.id IS NOT NULL
