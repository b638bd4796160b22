-- count_violations: reference result over the delivered tables, for DuckDB.
SELECT 'null_pickup' AS "check", count_if(tpep_pickup_datetime IS NULL) AS violations FROM trip_records
UNION ALL SELECT 'null_dropoff', count_if(tpep_dropoff_datetime IS NULL) FROM trip_records
UNION ALL SELECT 'nonpositive_distance', count_if(trip_distance <= 0 AND NOT isnan(trip_distance)) FROM trip_records
UNION ALL SELECT 'negative_fare', count_if(fare_amount < 0 AND NOT isnan(fare_amount)) FROM trip_records
UNION ALL SELECT 'nonpositive_duration', count_if(date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 0) FROM trip_records
