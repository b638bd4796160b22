-- agg_mean: reference result over the delivered tables, for DuckDB.
WITH silver AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, ingest_month,
         CAST(tpep_pickup_datetime AS DATE) AS event_date,
         date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
         CASE WHEN trip_distance = 0 THEN NULL ELSE CASE WHEN (CAST((fare_amount / trip_distance) AS VARCHAR) IN ('nan', '-nan')) THEN (fare_amount / trip_distance) ELSE round(TRY_CAST(CAST((fare_amount / trip_distance) AS VARCHAR) AS DECIMAL(38,20)), 3)::DOUBLE END END AS fare_per_mile
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND trip_distance > 0 AND fare_amount >= 0
    AND strftime(tpep_pickup_datetime, '%Y-%m') = ingest_month
    AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
)
SELECT event_date,
       CASE WHEN count(trip_distance) = 0 THEN NULL WHEN bool_or((CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE ((2 * 1000 * sum(TRY_CAST(round(trip_distance * 100) AS HUGEINT)) + 100 * count(trip_distance)) // (2 * 100 * count(trip_distance)))::DOUBLE / 1000 END AS avg_trip_distance,
       CASE WHEN count(trip_duration_minutes) = 0 THEN NULL WHEN bool_or((CAST(trip_duration_minutes AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE ((2 * 100 * sum(TRY_CAST(round(trip_duration_minutes * 1) AS HUGEINT)) + 1 * count(trip_duration_minutes)) // (2 * 1 * count(trip_duration_minutes)))::DOUBLE / 100 END AS avg_trip_duration_minutes,
       CASE WHEN count(fare_per_mile) = 0 THEN NULL WHEN bool_or((CAST(fare_per_mile AS VARCHAR) IN ('nan', '-nan'))) THEN 'NaN'::DOUBLE ELSE ((2 * 1000 * sum(TRY_CAST(round(fare_per_mile * 1000) AS HUGEINT)) + 1000 * count(fare_per_mile)) // (2 * 1000 * count(fare_per_mile)))::DOUBLE / 1000 END AS avg_fare_per_mile
FROM silver GROUP BY event_date
