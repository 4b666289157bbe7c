-- Every cell of the stored tables as text, with the type of its column.
SELECT 'issues' AS table_name, column_name, cell.*
FROM (SELECT {'text': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))} FROM issues)
     UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'issue_comments', column_name, cell.*
FROM (SELECT {'text': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))} FROM issue_comments)
     UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'issues__labels', column_name, cell.*
FROM (SELECT {'text': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))} FROM issues__labels)
     UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'issues__assignees', column_name, cell.*
FROM (SELECT {'text': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))} FROM issues__assignees)
     UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
