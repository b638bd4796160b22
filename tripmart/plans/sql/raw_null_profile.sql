-- raw_null_profile: reference result over the delivered tables, for DuckDB.
WITH m AS (SELECT ingest_month, count(*) AS row_count FROM trip_records GROUP BY 1)
SELECT t.ingest_month, 'VendorID' AS column_name, m.row_count, count_if(VendorID IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'tpep_pickup_datetime' AS column_name, m.row_count, count_if(tpep_pickup_datetime IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'tpep_dropoff_datetime' AS column_name, m.row_count, count_if(tpep_dropoff_datetime IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'passenger_count' AS column_name, m.row_count, count_if(passenger_count IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'trip_distance' AS column_name, m.row_count, count_if(trip_distance IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'RatecodeID' AS column_name, m.row_count, count_if(RatecodeID IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'store_and_fwd_flag' AS column_name, m.row_count, count_if(store_and_fwd_flag IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'PULocationID' AS column_name, m.row_count, count_if(PULocationID IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'DOLocationID' AS column_name, m.row_count, count_if(DOLocationID IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'payment_type' AS column_name, m.row_count, count_if(payment_type IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'fare_amount' AS column_name, m.row_count, count_if(fare_amount IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'extra' AS column_name, m.row_count, count_if(extra IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'mta_tax' AS column_name, m.row_count, count_if(mta_tax IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'tip_amount' AS column_name, m.row_count, count_if(tip_amount IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'tolls_amount' AS column_name, m.row_count, count_if(tolls_amount IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'improvement_surcharge' AS column_name, m.row_count, count_if(improvement_surcharge IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'total_amount' AS column_name, m.row_count, count_if(total_amount IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'congestion_surcharge' AS column_name, m.row_count, count_if(congestion_surcharge IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
UNION ALL SELECT t.ingest_month, 'airport_fee' AS column_name, m.row_count, count_if(airport_fee IS NULL) AS null_count FROM trip_records t JOIN m USING (ingest_month) GROUP BY t.ingest_month, m.row_count
