WITH signatures AS (
    SELECT resource_name, run_no, field_path AS field_name,
           string_agg(DISTINCT json_type, ',' ORDER BY json_type) AS kinds
    FROM json_values
    WHERE depth = 1 AND record_id IS NOT NULL AND json_type != 'null'
    GROUP BY ALL
),
course AS (
    SELECT resource_name, run_no, field_name, lag(kinds) OVER runs AS old_types, kinds AS new_types,
           lag(run_no) OVER runs AS earlier_run
    FROM (SELECT DISTINCT resource_name, run_no FROM signatures)
    JOIN (SELECT DISTINCT resource_name, field_name FROM signatures) USING (resource_name)
    LEFT JOIN signatures USING (resource_name, run_no, field_name)
    WINDOW runs AS (PARTITION BY resource_name, field_name ORDER BY run_no)
)
SELECT resource_name, run_no, field_name, old_types, new_types,
       CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'dropped' ELSE 'retyped' END AS change_type
FROM course
WHERE earlier_run IS NOT NULL AND old_types IS DISTINCT FROM new_types
