-- filter_bounds: reference result over the delivered tables, for DuckDB.
SELECT * FROM trip_records
WHERE trip_distance > 0 AND fare_amount >= 0
