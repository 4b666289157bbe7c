-- The last fetched version of each pull request.
SELECT *, json_list(doc, '$.labels') AS label_list, json_list(doc, '$.requested_teams') AS team_list
FROM pull_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1
