-- The winning delivery of each comment of those issues.
SELECT listing.id, parent.id AS _issues_id, repo_id, listing.item
FROM replayed_issues AS parent JOIN whole_listings AS listing ON listing.first_url = parent.comments_url
WHERE listing.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing.id ORDER BY listing.response_id DESC, listing.pos DESC, repo_id DESC, parent.id DESC) = 1
