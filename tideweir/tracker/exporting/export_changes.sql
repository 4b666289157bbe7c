WITH candidates AS (
    SELECT * FROM issue_versions
    QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY updated_at DESC, fetch_seq DESC) = 1
),
compared AS (
    SELECT *, greatest((SELECT max(updated_at) FROM issues WHERE id = own.id),
                       (SELECT max(updated_at)
                           FROM candidates WHERE id = own.id AND run_no < own.run_no)) AS known_until
    FROM candidates AS own
)
SELECT run_no, id, CASE WHEN known_until IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       repo_id, state, title, updated_at
FROM compared
WHERE known_until IS NULL OR updated_at > known_until
