-- dimension_drop_null_keys: reference result over the delivered tables, for DuckDB.
WITH zones AS (
  SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(LocationID) AS INTEGER) END AS LocationID,
         Borough AS pu_borough, Zone AS pu_zone, service_zone AS pu_service_zone
  FROM taxi_zones
)
SELECT * FROM zones WHERE LocationID IS NOT NULL
