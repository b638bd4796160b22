-- filter_not_null: reference result over the delivered tables, for DuckDB.
SELECT * FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
