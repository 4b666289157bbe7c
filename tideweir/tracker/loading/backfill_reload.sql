WITH candidates AS (
    SELECT id, repo_id, state, title, updated_at
    FROM issue_versions
    WHERE number IS NOT NULL AND state = 'open'
      AND updated_at >= TIMESTAMP '2024-06-01' AND updated_at < TIMESTAMP '2024-07-15'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetch_seq DESC) = 1
)
SELECT *, 'inserted' AS merge_action FROM candidates ANTI JOIN issues USING (id)
UNION ALL
SELECT candidates.*, 'replaced' FROM candidates JOIN issues USING (id) WHERE candidates.updated_at >= issues.updated_at
UNION ALL
SELECT id, issues.repo_id, issues.state, issues.title, issues.updated_at, 'skipped'
FROM candidates JOIN issues USING (id)
WHERE candidates.updated_at < issues.updated_at
