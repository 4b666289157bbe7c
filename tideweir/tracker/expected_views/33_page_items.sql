-- The elements of all good pages, and whether the walk reached them.
SELECT *, json_integer(item, '$.id') AS id, json_integer(item, '$.number') AS number,
       page_no BETWEEN 1 AND last_page AS is_walked
FROM (SELECT listing, page_no, unnest(items) AS item, CAST(unnest(range(len(items))) AS INTEGER) AS pos
    FROM newest_pages)
JOIN listing_ends USING (listing)
