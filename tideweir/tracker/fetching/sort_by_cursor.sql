SELECT *, (sort_pos - 1) // 100 + 1 AS page_no
FROM (SELECT id, updated_at, row_number() OVER (ORDER BY updated_at DESC, id) AS sort_pos FROM issues)
