SELECT id, repo_name, number, title, state, pull_request__url IS NOT NULL AS is_pull_request,
       coalesce((SELECT list(name ORDER BY _pos) FROM issues__labels
                 WHERE _parent_id = issues.id AND name IS NOT NULL), []) AS label_names,
       coalesce((SELECT list(login ORDER BY _pos) FROM issues__assignees
                 WHERE _parent_id = issues.id AND login IS NOT NULL), []) AS assignee_logins,
       (SELECT count(*) FROM issue_comments WHERE _issues_id = issues.id) AS n_comments,
       (SELECT count(DISTINCT user__id) FROM issue_comments WHERE _issues_id = issues.id) AS n_commenters,
       (SELECT max(created_at) FROM issue_comments WHERE _issues_id = issues.id) AS last_comment_at
FROM issues LEFT JOIN repositories USING (repo_id)
