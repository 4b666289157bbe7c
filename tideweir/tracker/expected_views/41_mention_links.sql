-- Each comment's links to other issues. The body is split at '#', and both sides of each cut are checked.
WITH cuts AS (
    SELECT id, _issues_id, created_at, pieces, unnest(range(2, len(pieces) + 1)) AS n
    FROM (SELECT *, string_split(body, '#') AS pieces FROM issue_comments)
),
mentions AS MATERIALIZED (
    SELECT cuts.id AS comment_id, cuts.created_at, origin.id AS source_id, origin.repo_id,
           try_cast(regexp_extract(pieces[n], '^([0-9]{1,18})($|[^A-Za-z0-9_])', 1) AS BIGINT) AS number
    FROM cuts JOIN issues AS origin ON origin.id = cuts._issues_id
    WHERE NOT regexp_matches(pieces[n - 1], '[A-Za-z0-9_]$')
)
SELECT DISTINCT comment_id, mentions.created_at, source_id, target.id AS target_id
FROM mentions JOIN issues AS target USING (repo_id, number)
WHERE source_id != target.id
