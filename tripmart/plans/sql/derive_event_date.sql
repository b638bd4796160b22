-- derive_event_date: reference result over the delivered tables, for DuckDB.
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS event_date FROM trip_records
