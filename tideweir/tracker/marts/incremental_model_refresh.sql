WITH writes AS (
    SELECT id, repo_id, state, reactions__total_count AS reactions, CAST(NULL AS INTEGER) AS run_no FROM issues
    UNION ALL
    SELECT id, repo_id, state, json_integer(doc, '$.reactions.total_count'), run_no
    FROM issue_versions
    QUALIFY row_number() OVER (PARTITION BY run_no, id ORDER BY updated_at DESC, fetch_seq DESC) = 1
),
lives AS (SELECT *, lead(run_no) OVER (PARTITION BY id ORDER BY run_no NULLS FIRST) AS replaced_in FROM writes),
touched AS (SELECT run_no, repo_id FROM lives UNION SELECT replaced_in, repo_id FROM lives)
SELECT touched.run_no, touched.repo_id, count(id) AS n_issues, count(id) FILTER (state = 'open') AS n_open,
       CAST(coalesce(sum(reactions), 0) AS BIGINT) AS n_reactions
FROM touched
LEFT JOIN lives ON lives.repo_id = touched.repo_id
               AND coalesce(lives.run_no, -2147483648) <= touched.run_no
               AND coalesce(replaced_in, 2147483647) > touched.run_no
WHERE touched.run_no IS NOT NULL
GROUP BY ALL
