-- silver_quarantine: reference result over the delivered tables, for DuckDB.
SELECT * FROM (SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
            WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
            WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
            WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'bad_fare'
            WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> ingest_month THEN 'wrong_month'
            WHEN date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 0 THEN 'short_duration' END AS reject_reason FROM trip_records) WHERE reject_reason IS NOT NULL
