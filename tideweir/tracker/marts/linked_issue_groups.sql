WITH RECURSIVE links AS (
    SELECT source_id AS a, target_id AS b FROM mention_links UNION SELECT target_id, source_id FROM mention_links
),
reached AS (
    SELECT id, id AS origin FROM issues WHERE NOT EXISTS (FROM links WHERE a = id AND b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
