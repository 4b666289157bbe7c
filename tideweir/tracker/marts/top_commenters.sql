WITH counted AS (
    SELECT repo_id, user__id AS user_id, count(*) AS n_comments, count(DISTINCT _issues_id) AS n_threads
    FROM issue_comments
    WHERE user__id IS NOT NULL AND user__type IS DISTINCT FROM 'Bot'
    GROUP BY ALL
)
SELECT repo_id, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY n_comments DESC, user_id) AS INTEGER) AS rank_no,
       user_id, n_comments, n_threads, n_comments / sum(n_comments) OVER (PARTITION BY repo_id) AS comment_share
FROM counted
QUALIFY rank_no <= 5
