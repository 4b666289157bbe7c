WITH batch AS (
    SELECT id AS _parent_id, json_list(doc, '$.labels') AS label_list, json_list(doc, '$.assignees') AS user_list
    FROM issue_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetch_seq DESC) = 1
)
SELECT 'issues__labels' AS table_name, _parent_id, _pos, id, name AS item_name
FROM issues__labels ANTI JOIN batch USING (_parent_id)
UNION ALL
SELECT 'issues__assignees', _parent_id, _pos, id, login FROM issues__assignees ANTI JOIN batch USING (_parent_id)
UNION ALL
SELECT 'issues__labels', _parent_id, CAST(pos AS INTEGER), json_integer(item, '$.id'), json_text(item, '$.name')
FROM (SELECT _parent_id, unnest(label_list) AS item, unnest(range(len(label_list))) AS pos FROM batch)
UNION ALL
SELECT 'issues__assignees', _parent_id, CAST(pos AS INTEGER), json_integer(item, '$.id'), json_text(item, '$.login')
FROM (SELECT _parent_id, unnest(user_list) AS item, unnest(range(len(user_list))) AS pos FROM batch)
