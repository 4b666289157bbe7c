WITH RECURSIVE written AS MATERIALIZED (
    SELECT origin.id, origin.repo_id, mark.id AS comment_id,
           try_cast(regexp_extract(mark.body, '^(?i:duplicate of) #([0-9]{1,18})($|[^A-Za-z0-9_])', 1) AS BIGINT)
               AS number
    FROM issue_comments AS mark JOIN issues AS origin ON origin.id = mark._issues_id
),
marks AS MATERIALIZED (
    SELECT written.id, target.id AS duplicate_of
    FROM written JOIN (SELECT repo_id, number, max(id) AS id FROM issues GROUP BY ALL) AS target USING (repo_id, number)
    WHERE written.id != target.id
    QUALIFY row_number() OVER (PARTITION BY written.id ORDER BY comment_id DESC, target.id DESC) = 1
),
ending AS (
    SELECT id, duplicate_of AS root_id, 1 AS n_hops FROM marks WHERE duplicate_of NOT IN (SELECT id FROM marks)
    UNION ALL
    SELECT marks.id, root_id, n_hops + 1 FROM marks JOIN ending ON ending.id = marks.duplicate_of
)
SELECT * FROM marks LEFT JOIN ending USING (id)
