WITH bad AS (
    SELECT repo_id, run_no, fetch_seq FROM issue_records WHERE id IS NULL OR number IS NULL OR updated_at IS NULL
),
batches AS (
    SELECT repo_id, run_no, count(*) AS n_records, count(bad.fetch_seq) AS n_bad, min(bad.fetch_seq) AS first_bad_seq
    FROM issue_records LEFT JOIN bad USING (repo_id, run_no, fetch_seq)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN EXISTS (FROM bad WHERE bad.repo_id = batches.repo_id AND bad.run_no < batches.run_no) THEN 'held'
            WHEN n_bad > 0 THEN 'refused' ELSE 'passed' END AS verdict
FROM batches
