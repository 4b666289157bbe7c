WITH threads AS (
    SELECT coalesce(id, _issues_id) AS issue_id, id IS NULL AS is_orphan, comments AS n_reported,
           coalesce(n, 0) AS n_stored
    FROM issues FULL JOIN (SELECT _issues_id, count(*) AS n FROM issue_comments GROUP BY ALL) ON id = _issues_id
)
SELECT issue_id, n_reported, n_stored,
       CASE WHEN is_orphan THEN 'no_parent' WHEN n_reported IS NULL THEN 'no_counter'
            WHEN n_stored < n_reported THEN 'too_few' ELSE 'too_many' END AS finding
FROM threads
WHERE n_reported IS DISTINCT FROM n_stored
