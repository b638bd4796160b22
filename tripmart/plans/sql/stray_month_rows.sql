-- stray_month_rows: reference result over the delivered tables, for DuckDB.
WITH both_tables AS (
  SELECT tpep_pickup_datetime, ingest_month FROM trip_records
  UNION ALL SELECT tpep_pickup_datetime, ingest_month FROM legacy_trip_records
)
SELECT ingest_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS row_count
FROM both_tables
WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> ingest_month
GROUP BY 1, 2
