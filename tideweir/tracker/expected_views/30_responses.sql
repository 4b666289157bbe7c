-- Each response once. items is null unless the response is good.
SELECT *, json_list(doc, '$') AS items, coalesce(contains(link_header, 'rel="next"'), false) AS has_next
FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM api_pages)
