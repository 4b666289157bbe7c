WITH labelled AS (
    SELECT DISTINCT issues.id, repo_id, created_at, name AS label_name
    FROM issues LEFT JOIN issues__labels ON _parent_id = issues.id AND name IS NOT NULL
    WHERE state = 'open' AND pull_request__url IS NULL
)
SELECT repo_id, label_name, count(*) AS n_open,
       count(*) FILTER (id NOT IN (SELECT _parent_id FROM issues__assignees WHERE id IS NOT NULL)) AS n_unassigned,
       count(*) FILTER (id NOT IN (SELECT _issues_id FROM issue_comments WHERE author_association = 'MEMBER'))
           AS n_unanswered,
       min(created_at) AS oldest_created_at
FROM labelled
GROUP BY repo_id, label_name
