-- Each landed issue once. doc is null unless the payload is a JSON object.
SELECT *, json_integer(doc, '$.id') AS id, json_integer(doc, '$.number') AS number,
       json_text(doc, '$.state') AS state, json_text(doc, '$.title') AS title,
       json_time(doc, '$.updated_at') AS updated_at
FROM (SELECT DISTINCT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
      FROM issue_payloads)
