-- Each landed comment once. doc is null unless the payload is a JSON object.
SELECT *, json_integer(doc, '$.id') AS id
FROM (SELECT DISTINCT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
      FROM comment_payloads)
