-- The audit of an export that holds exactly its table.
SELECT table_name, max(n_rows) AS n_rows, CAST(count(*) AS INTEGER) AS n_columns,
       CAST(sum(n_null) AS BIGINT) AS n_null_cells, CAST(0 AS BIGINT) AS n_missing, CAST(0 AS BIGINT) AS n_extra
FROM column_counts
GROUP BY table_name
