-- The profile of every column of the stored tables, those of empty tables included.
WITH listed AS (
    SELECT 'issues' AS table_name, column_name, column_type FROM (DESCRIBE issues)
    UNION ALL SELECT 'issue_comments', column_name, column_type FROM (DESCRIBE issue_comments)
    UNION ALL SELECT 'issues__labels', column_name, column_type FROM (DESCRIBE issues__labels)
    UNION ALL SELECT 'issues__assignees', column_name, column_type FROM (DESCRIBE issues__assignees)
)
SELECT table_name, column_name, count(kind) AS n_rows, count(kind) - count(text) AS n_null,
       count(DISTINCT text) AS n_distinct,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (text = '') END AS n_empty,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(text)) END AS max_length
FROM listed LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
