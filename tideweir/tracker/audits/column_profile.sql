SELECT * FROM column_counts WHERE table_name IN ('issues', 'issue_comments')
