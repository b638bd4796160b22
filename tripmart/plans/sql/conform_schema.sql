-- conform_schema: reference result over the delivered tables, for DuckDB.
SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID,
       tpep_pickup_datetime,
       tpep_dropoff_datetime,
       CASE WHEN passenger_count = floor(passenger_count) AND passenger_count BETWEEN -2147483648 AND 2147483647 THEN CAST(passenger_count AS INTEGER) END AS passenger_count,
       trip_distance,
       CASE WHEN RatecodeID = floor(RatecodeID) AND RatecodeID BETWEEN -2147483648 AND 2147483647 THEN CAST(RatecodeID AS INTEGER) END AS RatecodeID,
       store_and_fwd_flag,
       TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
       TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       fare_amount,
       extra,
       mta_tax,
       tip_amount,
       tolls_amount,
       improvement_surcharge,
       total_amount,
       congestion_surcharge,
       Airport_fee AS airport_fee,
       ingest_month, source_file
FROM legacy_trip_records
