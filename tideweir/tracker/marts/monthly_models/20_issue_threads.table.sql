-- Each issue with its number of comments. They are counted before the join, so a long thread is one row.
SELECT issue.*, coalesce(thread.n_comments, 0) AS n_comments
FROM stg_issues AS issue
LEFT JOIN (SELECT _issues_id, count(*) AS n_comments FROM issue_comments GROUP BY _issues_id) AS thread
       ON thread._issues_id = issue.id
