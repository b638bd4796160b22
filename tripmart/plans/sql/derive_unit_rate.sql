-- derive_unit_rate: reference result over the delivered tables, for DuckDB.
SELECT *, CASE WHEN trip_distance = 0 THEN NULL ELSE CASE WHEN (CAST((fare_amount / trip_distance) AS VARCHAR) IN ('nan', '-nan')) THEN (fare_amount / trip_distance) ELSE round(TRY_CAST(CAST((fare_amount / trip_distance) AS VARCHAR) AS DECIMAL(38,20)), 3)::DOUBLE END END AS fare_per_mile FROM trip_records
