WITH listed AS (
    SELECT *, json_time(item, '$.updated_at') AS updated_at
    FROM page_items
    WHERE resource_name = 'issues' AND issue_number IS NULL AND outcome = 'complete' AND is_walked
),
winners AS (
    SELECT repo_id, id, number, item, updated_at
    FROM listed
    WHERE id IS NOT NULL AND number IS NOT NULL AND json_text(item, '$.state') = 'open'
      AND updated_at >= TIMESTAMP '2024-06-08'
    QUALIFY row_number() OVER (PARTITION BY repo_id, id ORDER BY updated_at DESC, page_no DESC, pos DESC) = 1
),
threads AS (
    SELECT ends.repo_id, ends.issue_number AS number, count(DISTINCT id) FILTER (is_walked) AS n_comments
    FROM listing_ends AS ends LEFT JOIN page_items USING (listing)
    WHERE ends.resource_name = 'issue_comments' AND ends.outcome = 'complete'
    GROUP BY ALL
),
loaded AS (
    SELECT * FROM winners LEFT JOIN threads USING (repo_id, number)
    QUALIFY bool_and(n_comments IS NOT NULL) OVER (PARTITION BY repo_id)
)
SELECT repo_id, id, number, json_text(item, '$.title') AS title, updated_at,
       coalesce(len(json_list(item, '$.labels')), 0) AS n_labels, n_comments
FROM loaded
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, repo_id DESC) = 1
