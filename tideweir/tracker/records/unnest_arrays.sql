WITH pull_labels AS (SELECT id, unnest(label_list) AS item, unnest(range(len(label_list))) AS pos FROM latest_pulls),
teams AS (SELECT id, unnest(team_list) AS item, unnest(range(len(team_list))) AS pos FROM latest_pulls),
members AS (
    SELECT id, pos AS team_pos, unnest(member_list) AS member, unnest(range(len(member_list))) AS member_pos
    FROM (SELECT *, json_list(item, '$.members') AS member_list FROM teams)
)
SELECT 'pulls__labels' AS table_name, id AS _parent_id, CAST(pos AS VARCHAR) AS pos_path,
       json_integer(item, '$.id') AS id, json_text(item, '$.name') AS item_name
FROM pull_labels
UNION ALL
SELECT 'pulls__requested_teams', id, CAST(pos AS VARCHAR), json_integer(item, '$.id'), json_text(item, '$.slug')
FROM teams
UNION ALL
SELECT 'pulls__requested_teams__members', id, concat(team_pos, '.', member_pos),
       json_integer(member, '$.id'), json_text(member, '$.login')
FROM members
