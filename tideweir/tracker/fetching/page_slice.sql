SELECT id, _issues_id, body, updated_at,
       CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id) - 100 AS INTEGER) AS page_pos
FROM issue_comments
QUALIFY page_pos BETWEEN 1 AND 100
