SELECT issue.id AS issue_id, issue.repo_id, reply.id AS reply_id, reply.user__id AS responder_id,
       (epoch_us(reply.created_at) - epoch_us(issue.created_at)) // 1000000 AS wait_seconds
FROM issues AS issue
LEFT JOIN (SELECT * FROM issue_comments WHERE user__id IS NOT NULL AND user__type IS DISTINCT FROM 'Bot') AS reply
       ON reply._issues_id = issue.id AND reply.created_at >= issue.created_at
      AND reply.user__id IS DISTINCT FROM issue.user__id
WHERE issue.pull_request__url IS NULL AND issue.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue.id ORDER BY reply.created_at, reply.id) = 1
