-- filter_in_period: reference result over the delivered tables, for DuckDB.
SELECT * FROM trip_records
WHERE strftime(tpep_pickup_datetime, '%Y-%m') = ingest_month
