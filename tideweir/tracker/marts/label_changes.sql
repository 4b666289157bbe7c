WITH steps AS (
    SELECT id, updated_at, label_list, lag(updated_at) OVER course AS earlier_at,
           lead(updated_at) OVER course AS later_at
    FROM (SELECT *, json_list(doc, '$.labels') AS label_list FROM instant_versions)
    WHERE label_list IS NOT NULL
    WINDOW course AS (PARTITION BY id ORDER BY updated_at)
),
named AS (SELECT *, json_text(item, '$.name') AS label_name FROM (SELECT *, unnest(label_list) AS item FROM steps)),
afterwards AS (
    SELECT id, updated_at AS changed_at, label_name FROM named WHERE earlier_at IS NOT NULL AND label_name IS NOT NULL
),
beforehand AS (
    SELECT id, later_at AS changed_at, label_name FROM named WHERE later_at IS NOT NULL AND label_name IS NOT NULL
)
SELECT *, 'added' AS change_type FROM (FROM afterwards EXCEPT FROM beforehand)
UNION ALL
SELECT *, 'removed' FROM (FROM beforehand EXCEPT FROM afterwards)
