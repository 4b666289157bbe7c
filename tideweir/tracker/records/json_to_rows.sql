SELECT fetch_seq, repo_id, id, number, json_integer(doc, '$.comments') AS comments, title,
       json_text(doc, '$.body') AS body, state, json_boolean(doc, '$.locked') AS locked,
       json_time(doc, '$.created_at') AS created_at, updated_at, json_time(doc, '$.closed_at') AS closed_at
FROM issue_records
WHERE doc IS NOT NULL
