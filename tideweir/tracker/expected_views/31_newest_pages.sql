-- The response that counts for each page.
SELECT *, concat_ws('/', repo_id, resource_name, issue_number) AS listing
FROM responses
QUALIFY row_number() OVER (PARTITION BY repo_id, resource_name, issue_number, page_no ORDER BY response_id DESC) = 1
