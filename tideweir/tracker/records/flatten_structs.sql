SELECT fetch_seq, id,
       json_integer(doc, '$.user.id') AS user__id,
       json_text(doc, '$.user.login') AS user__login,
       json_boolean(doc, '$.user.site_admin') AS user__site_admin,
       json_text(doc, '$.milestone.title') AS milestone__title,
       json_time(doc, '$.milestone.due_on') AS milestone__due_on,
       json_text(doc, '$.milestone.creator.login') AS milestone__creator__login,
       json_text(doc, '$.pull_request.url') AS pull_request__url,
       json_integer(doc, '$.reactions.total_count') AS reactions__total_count,
       json_integer(doc, '$.reactions."+1"') AS reactions__plus_1,
       json_integer(doc, '$.reactions."-1"') AS reactions__minus_1,
       json_number(doc, '$.sub_issues_summary.percent_completed') AS sub_issues_summary__percent_completed
FROM issue_records
WHERE id IS NOT NULL
