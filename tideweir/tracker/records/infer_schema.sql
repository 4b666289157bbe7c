SELECT resource_name, field_path, json_type, count(*) AS n_values, min(run_no) AS first_run, max(run_no) AS last_run
FROM json_values
GROUP BY ALL
