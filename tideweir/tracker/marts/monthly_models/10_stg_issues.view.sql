-- Issues proper: no pull requests, and none without a creation time.
SELECT *
FROM issues
WHERE pull_request__url IS NULL AND created_at IS NOT NULL
