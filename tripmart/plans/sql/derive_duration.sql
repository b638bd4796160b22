-- derive_duration: reference result over the delivered tables, for DuckDB.
SELECT *, date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes FROM trip_records
