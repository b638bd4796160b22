-- bronze_duplicate_loads: reference result over the delivered tables, for DuckDB.
SELECT source_file, count(*) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       sum(row_count)::BIGINT AS rows_loaded
FROM bronze_loads GROUP BY source_file HAVING count(*) > 1
