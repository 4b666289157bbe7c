-- Whether anyone has taken each open issue, and whether a member has answered it.
SELECT issue.*,
       assigned._parent_id IS NOT NULL AS is_assigned,
       answered._issues_id IS NOT NULL AS is_answered
FROM open_issues AS issue
LEFT JOIN (SELECT DISTINCT _parent_id FROM issues__assignees WHERE id IS NOT NULL) AS assigned
       ON assigned._parent_id = issue.id
LEFT JOIN (SELECT DISTINCT _issues_id FROM issue_comments WHERE author_association = 'MEMBER') AS answered
       ON answered._issues_id = issue.id
