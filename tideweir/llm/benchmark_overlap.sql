-- For DuckDB: the same result by a join of all windows, against which the job is tested.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0),
passages AS (
    SELECT is_item, id, width,
           unnest(range(len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[n + 1 : n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
),
hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item, unnest(range(doc.first_word, doc.first_word + doc.width)) AS word
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
