-- scan_pending_files: reference result over the delivered tables, for DuckDB.
SELECT file_path, regexp_extract(file_path, 'ingest_month=(\d{4}-\d{2})', 1) AS ingest_month,
       regexp_extract(file_path, '\.(parquet|csv)$', 1) AS file_format, size_bytes
FROM landing_files
WHERE size_bytes > 0
  AND regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[^._][^/]*\.(parquet|csv)$')
  AND file_path NOT IN (SELECT source_file FROM bronze_loads)
