-- Per repository and label: the open issues that still wait for attention. Unlabelled ones have a null label.
SELECT issue.repo_id,
       label.name AS label_name,
       count(*) AS n_open,
       count_if(NOT is_assigned) AS n_unassigned,
       count_if(NOT is_answered) AS n_unanswered,
       min(created_at) AS oldest_created_at
FROM issue_attention AS issue
LEFT JOIN (SELECT DISTINCT _parent_id, name FROM issues__labels WHERE name IS NOT NULL) AS label
       ON label._parent_id = issue.id
GROUP BY ALL
