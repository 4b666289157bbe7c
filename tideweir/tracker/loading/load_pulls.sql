WITH pulls AS (
    SELECT *, json_list(doc, '$.requested_teams') AS team_list
    FROM pull_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC, fetch_seq DESC) = 1
),
members AS (
    SELECT id, CAST(sum(len(json_list(team, '$.members'))) AS BIGINT) AS n_members
    FROM (SELECT id, unnest(team_list) AS team FROM pulls)
    GROUP BY id
)
SELECT id, repo_id, json_integer(doc, '$.number') AS number, json_text(doc, '$.state') AS state,
       json_text(doc, '$.title') AS title, json_text(doc, '$.user.login') AS user__login,
       json_text(doc, '$.head.repo.owner.login') AS head__repo__owner__login,
       json_text(doc, '$.base.ref') AS base__ref, json_time(doc, '$.merged_at') AS merged_at,
       coalesce(len(json_list(doc, '$.labels')), 0) AS n_labels, coalesce(len(team_list), 0) AS n_teams,
       coalesce(n_members, 0) AS n_members, run_no AS loaded_run
FROM pulls LEFT JOIN members USING (id)
