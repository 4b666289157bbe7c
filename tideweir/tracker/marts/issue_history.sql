WITH starts AS (
    SELECT id, state, title, updated_at
    FROM instant_versions
    WINDOW course AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY row_number() OVER course = 1
         OR state IS DISTINCT FROM lag(state) OVER course OR title IS DISTINCT FROM lag(title) OVER course
)
SELECT id, CAST(row_number() OVER course AS INTEGER) AS version_no, state, title,
       updated_at AS valid_from, lead(updated_at) OVER course AS valid_to
FROM starts
WINDOW course AS (PARTITION BY id ORDER BY updated_at)
