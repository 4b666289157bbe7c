-- The elements of each recorded listing that can be followed to its end. A page without any keeps one row.
WITH RECURSIVE walk (first_url, url) AS (
    SELECT url, url FROM answers
    UNION
    SELECT first_url, next_url FROM walk JOIN answers USING (url) WHERE next_url IS NOT NULL
),
walked AS (
    SELECT first_url, response_id, CASE WHEN len(items) > 0 THEN items ELSE [NULL] END AS items
    FROM walk JOIN answers USING (url)
    QUALIFY bool_or(next_url IS NULL) OVER (PARTITION BY first_url)
)
SELECT *, json_integer(item, '$.id') AS id, json_integer(item, '$.number') AS number,
       json_time(item, '$.updated_at') AS updated_at
FROM (SELECT first_url, response_id, unnest(items) AS item, unnest(range(len(items))) AS pos FROM walked)
