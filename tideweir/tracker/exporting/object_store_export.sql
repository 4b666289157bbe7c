SELECT * FROM faithful_exports WHERE table_name IN ('issues', 'issue_comments')
