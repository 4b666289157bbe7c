-- The issues opened per repository and month, and how many of them nobody has answered.
SELECT repo_id,
       trunc(cast(created_at AS date), 'month') AS month_start,
       count(*) AS n_issues,
       count_if(state = 'open') AS n_open,
       sum(n_comments) AS n_comments,
       count_if(n_comments = 0) AS n_unanswered
FROM issue_threads
GROUP BY ALL
