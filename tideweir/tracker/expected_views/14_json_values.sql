-- Every value below the root of every landed object, with its path and JSON type.
WITH RECURSIVE walk AS (
    SELECT resource_name, run_no, id AS record_id, 0 AS depth, '' AS field_path, CAST(doc AS JSON) AS item
    FROM all_records WHERE doc IS NOT NULL
    UNION ALL
    SELECT resource_name, run_no, record_id, depth + 1,
           field_path || CASE WHEN json_type(item) = 'ARRAY' THEN '[]' WHEN depth = 0 THEN key ELSE '.' || key END,
               value
    FROM (SELECT * FROM walk WHERE json_type(item) IN ('OBJECT', 'ARRAY')), json_each(item)
)
SELECT resource_name, run_no, record_id, depth, field_path,
       CASE WHEN json_integer(item, '$') IS NOT NULL THEN 'integer'
            WHEN json_type(item) IN ('UBIGINT', 'DOUBLE') THEN 'decimal'
            WHEN json_type(item) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(item)), 'null') END AS json_type
FROM walk
WHERE depth > 0
