-- The recorded response that counts for each URL.
SELECT url, response_id, items, regexp_extract_all(link_header, '<([^>]*)>; rel="next"', 1)[1] AS next_url
FROM (SELECT *, json_list(doc, '$') AS items
      FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM recorded_responses))
WHERE items IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id) = 1
