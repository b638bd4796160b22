-- zone_dimension_audit: reference result over the delivered tables, for DuckDB.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') THEN TRY_CAST(trim(LocationID) AS INTEGER) END AS k
  FROM taxi_zones
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY k) AS holders FROM parsed
)
SELECT LocationID, Borough, Zone, service_zone,
       CASE WHEN LocationID IS NULL THEN 'null_key' WHEN k IS NULL THEN 'bad_key' ELSE 'duplicate_key' END AS issue
FROM counted
WHERE LocationID IS NULL OR k IS NULL OR holders > 1
