-- Where the walk along each listing's next links ends.
WITH RECURSIVE walk AS (
    SELECT DISTINCT listing, repo_id, resource_name, issue_number, 1 AS page_no FROM newest_pages
    UNION ALL
    SELECT listing, walk.repo_id, walk.resource_name, walk.issue_number, page_no + 1
    FROM walk JOIN newest_pages USING (listing, page_no)
    WHERE items IS NOT NULL AND has_next
),
ends AS (SELECT listing, repo_id, resource_name, issue_number, max(page_no) AS last_page FROM walk GROUP BY ALL)
SELECT ends.*,
       CASE WHEN page.listing IS NULL THEN 'missing_page' WHEN items IS NULL THEN 'failed_page'
           ELSE 'complete' END AS outcome
FROM ends LEFT JOIN newest_pages AS page ON page.listing = ends.listing AND page.page_no = ends.last_page
