-- dedupe_by_key: reference result over the delivered tables, for DuckDB.
WITH zones AS (
  SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(LocationID) AS INTEGER) END AS LocationID,
         Borough AS pu_borough, Zone AS pu_zone, service_zone AS pu_service_zone
  FROM taxi_zones
),
lookup AS (
  SELECT LocationID, pu_borough, pu_zone, pu_service_zone FROM zones WHERE LocationID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY LocationID
                             ORDER BY pu_borough NULLS FIRST, pu_zone NULLS FIRST, pu_service_zone NULLS FIRST) = 1
)
SELECT * FROM lookup
