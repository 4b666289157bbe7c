SELECT 'issue_created_filled' AS check_name, count(*) AS n_rows, count(*) FILTER (created_at IS NULL) AS n_failed
FROM issues
UNION ALL
SELECT 'issue_state_accepted', count(*), count(*) FILTER (coalesce(state, '') NOT IN ('open', 'closed')) FROM issues
UNION ALL
SELECT 'issue_time_order', count(*), count(*) FILTER (least(closed_at, updated_at) < created_at) FROM issues
UNION ALL
SELECT 'issue_has_repository', count(*), count(*) FILTER (repo_id NOT IN (SELECT repo_id FROM repositories)) FROM issues
UNION ALL
SELECT 'comment_has_issue', count(*), count(*) FILTER (_issues_id NOT IN (SELECT id FROM issues)) FROM issue_comments
UNION ALL
SELECT 'comment_not_double_posted', count(*), count(*) FILTER (EXISTS (
           FROM issue_comments AS other
           WHERE other.id < own.id AND other._issues_id = own._issues_id AND other.user__id = own.user__id
             AND other.created_at = own.created_at AND other.body = own.body))
FROM issue_comments AS own
UNION ALL
SELECT 'label_has_issue', count(*), count(*) FILTER (_parent_id NOT IN (SELECT id FROM issues)) FROM issues__labels
UNION ALL
SELECT 'label_once_per_issue', count(*), count(*) FILTER (EXISTS (
           FROM issues__labels AS other
           WHERE other._pos < own._pos AND other._parent_id = own._parent_id AND other.id = own.id))
FROM issues__labels AS own
UNION ALL
SELECT 'assignee_has_issue', count(*), count(*) FILTER (_parent_id NOT IN (SELECT id FROM issues))
FROM issues__assignees
