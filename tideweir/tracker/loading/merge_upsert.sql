WITH batch AS (
    SELECT id, repo_id, number, state, title, json_text(doc, '$.milestone.title') AS milestone__title, updated_at,
           json_time(doc, '$.closed_at') AS closed_at
    FROM issue_versions
    WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetch_seq DESC) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM issues) THEN 'replaced' ELSE 'inserted' END AS merge_action FROM batch
UNION ALL
SELECT id, repo_id, number, state, title, milestone__title, updated_at, closed_at, 'kept'
FROM issues ANTI JOIN batch USING (id)
