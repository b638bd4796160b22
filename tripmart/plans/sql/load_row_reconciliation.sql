-- load_row_reconciliation: reference result over the delivered tables, for DuckDB.
WITH files AS (
  SELECT source_file FROM trip_records UNION ALL SELECT source_file FROM legacy_trip_records
),
per_file AS (SELECT source_file, count(*) AS delivered_rows FROM files GROUP BY source_file)
SELECT l.source_file, l.ingest_month, l.load_id, l.loaded_at, l.row_count AS logged_rows,
       coalesce(p.delivered_rows, 0) AS delivered_rows, l.row_count = coalesce(p.delivered_rows, 0) AS consistent
FROM bronze_loads l LEFT JOIN per_file p USING (source_file)
