WITH written AS (
    SELECT id, repo_id, issue_number, created_at
    FROM (SELECT *, json_time(doc, '$.created_at') AS created_at FROM comment_records)
    WHERE id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1
),
known AS (
    SELECT id, repo_id, number, state, updated_at, fetch_seq FROM issue_versions
    UNION ALL SELECT id, repo_id, number, state, updated_at, NULL FROM issues
)
SELECT written.*, known.id AS issue_id, state AS issue_state, updated_at AS version_at
FROM written
LEFT JOIN known ON known.repo_id = written.repo_id AND number = issue_number AND updated_at <= created_at
QUALIFY row_number() OVER (PARTITION BY written.id
    ORDER BY updated_at DESC, fetch_seq DESC NULLS LAST, known.id DESC) = 1
