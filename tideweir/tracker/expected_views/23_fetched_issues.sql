-- The issues that the incremental load takes.
SELECT * FROM offered_issues WHERE updated_at >= start_value
