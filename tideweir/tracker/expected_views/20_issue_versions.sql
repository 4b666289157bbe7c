-- The landed issues that have an id and a time.
SELECT * FROM issue_records WHERE id IS NOT NULL AND updated_at IS NOT NULL
