SELECT fetch_seq, json_text(doc, '$.updated_at') AS raw_value, updated_at AS parsed_at,
       strftime(updated_at, '%Y-%m-%dT%H:%M:%SZ') AS since_text
FROM issue_records
