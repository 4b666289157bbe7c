WITH newest AS (
    SELECT * FROM issue_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetch_seq DESC) = 1
)
SELECT id, issues.repo_id, issues.number, issues.updated_at AS stored_updated_at,
       newest.updated_at AS source_updated_at,
       json_time(doc, '$.closed_at') AS closed_at, json_text(doc, '$.state_reason') AS state_reason
FROM issues JOIN newest USING (id)
WHERE issues.state = 'open' AND newest.state = 'closed' AND newest.updated_at >= issues.updated_at
