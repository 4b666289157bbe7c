-- Issues and comments together.
SELECT repo_id, user__id, user__login, user__type, created_at, updated_at, true AS is_issue FROM issues
UNION ALL
SELECT repo_id, user__id, user__login, user__type, created_at, updated_at, false FROM issue_comments
