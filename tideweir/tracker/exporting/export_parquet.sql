SELECT * FROM issues
