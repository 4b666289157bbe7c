WITH listed AS (
    SELECT record.id, issues.id AS _issues_id, json_text(doc, '$.body') AS body, fetch_seq
    FROM comment_records AS record
    JOIN issues ON issues.repo_id = record.repo_id AND issues.number = record.issue_number
    QUALIFY run_no = max(run_no) OVER (PARTITION BY issues.id)
),
sound AS (SELECT _issues_id FROM listed GROUP BY ALL HAVING count(id) = count(*)),
merged AS (
    SELECT id, _issues_id, body
    FROM listed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC, _issues_id DESC) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM issue_comments) THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM merged
UNION ALL
SELECT id, _issues_id, body, CASE WHEN _issues_id IN (FROM sound) THEN 'deleted' ELSE 'kept' END
FROM issue_comments ANTI JOIN merged USING (id)
