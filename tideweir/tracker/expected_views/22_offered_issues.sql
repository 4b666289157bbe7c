-- The open issues that a load could use, each with its repository's cursor at the start of its run.
WITH usable AS (SELECT * FROM issue_versions WHERE number IS NOT NULL AND state = 'open'),
peaks AS (SELECT repo_id, run_no, max(updated_at) AS peak FROM usable GROUP BY ALL)
SELECT usable.*,
       greatest(coalesce(cursor_at, TIMESTAMP '2024-06-08'),
                (SELECT max(peak) FROM peaks WHERE peaks.repo_id = usable.repo_id AND peaks.run_no < usable.run_no))
           AS start_value
FROM usable LEFT JOIN saved_marks USING (repo_id)
