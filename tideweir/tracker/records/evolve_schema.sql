SELECT fetch_seq, run_no, id, json_number(doc, '$.review_score') AS review_score,
       json_extract_string(doc, '$.build_ref') AS build_ref, json_boolean(doc, '$.mergeable') AS mergeable,
       json_text(doc, '$.auto_merge.merge_method') AS auto_merge__merge_method
FROM pull_records
WHERE id IS NOT NULL
