WITH RECURSIVE edges AS MATERIALIZED (
    SELECT issue.user__id AS src, reply.user__id AS dst,
           count(*) / sum(count(*)) OVER (PARTITION BY issue.user__id) AS part
    FROM issue_comments AS reply JOIN issues AS issue ON issue.id = reply._issues_id
    WHERE issue.user__id != reply.user__id
      AND issue.user__type IS DISTINCT FROM 'Bot' AND reply.user__type IS DISTINCT FROM 'Bot'
    GROUP BY issue.user__id, reply.user__id
),
users AS MATERIALIZED (
    SELECT user_id, count(*) OVER () AS n, user_id NOT IN (SELECT src FROM edges) AS is_dangling
    FROM (SELECT src AS user_id FROM edges UNION SELECT dst FROM edges)
),
scores AS (
    SELECT 0 AS iteration, user_id, n, is_dangling, 1 / n AS score FROM users
    UNION ALL
    SELECT iteration + 1, user_id, n, is_dangling,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(CASE WHEN is_dangling THEN score ELSE 0 END) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score * part) AS received FROM scores JOIN edges ON src = user_id GROUP BY dst)
        ON dst = user_id
    WHERE iteration < 20
)
SELECT user_id, (SELECT count(*) FROM edges WHERE dst = user_id) AS n_helped, score FROM scores WHERE iteration = 20
