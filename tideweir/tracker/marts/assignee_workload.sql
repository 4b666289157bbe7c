WITH assignments AS (
    SELECT user_id, id, repo_id, updated_at, count(*) OVER (PARTITION BY id) AS n_assignees
    FROM (SELECT DISTINCT _parent_id, id AS user_id FROM issues__assignees WHERE id IS NOT NULL)
    JOIN issues ON id = _parent_id
    WHERE state = 'open'
)
SELECT user_id, count(*) AS n_open, count(DISTINCT repo_id) AS n_repos,
       count(*) FILTER (updated_at < TIMESTAMP '2024-06-01') AS n_idle, sum(1 / n_assignees) AS shared_load,
       first(id ORDER BY updated_at, id) AS idlest_issue_id
FROM assignments
GROUP BY user_id
