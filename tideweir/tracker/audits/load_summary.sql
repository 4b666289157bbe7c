WITH loaded AS (
    SELECT DISTINCT 'issues' AS table_name, run_no, id, id IN (SELECT id FROM issues) AS was_stored FROM fetched_issues
    UNION ALL
    SELECT DISTINCT 'issue_comments', run_no, id, id IN (SELECT id FROM issue_comments) FROM fetched_comments
),
judged AS (
    SELECT *, NOT was_stored AND run_no = min(run_no) OVER (PARTITION BY table_name, id) AS is_new FROM loaded
)
SELECT run_no, table_name, count(id) AS n_loaded, count(id) FILTER (is_new) AS n_inserted,
       count(id) FILTER (NOT is_new) AS n_replaced
FROM (SELECT DISTINCT run_no, unnest(['issues', 'issue_comments']) AS table_name FROM issue_payloads)
LEFT JOIN judged USING (run_no, table_name)
GROUP BY ALL
