-- filter_positive_duration: reference result over the delivered tables, for DuckDB.
SELECT * FROM trip_records
WHERE date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
