"""Trip data model: column names, the raw delivery schema and the layer layouts.

Every other module refers to taxi columns through the names defined here, so a
rename in the feed touches one file.
"""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
FARE = "fare_amount"
TIP = "tip_amount"
TOLLS = "tolls_amount"
TOTAL = "total_amount"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"

INGEST_MONTH = "ingest_month"
SOURCE_FILE = "source_file"
EVENT_DATE = "event_date"
DURATION = "trip_duration_minutes"
FARE_PER_MILE = "fare_per_mile"

INGESTED_AT = "_ingested_at"
LINEAGE_FILE = "_source_file"
LINEAGE_SYSTEM = "_source_system"

# Default label stamped into _source_system for yellow-cab deliveries.
SOURCE_SYSTEM = "nyc_tlc_yellow"

# The 19 raw trip fields in delivery order; CSV files bind to them by position.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField(PICKUP_ZONE, T.IntegerType()),
        T.StructField(DROPOFF_ZONE, T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField(TOLLS, T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

LINEAGE_COLUMNS = [INGEST_MONTH, INGESTED_AT, LINEAGE_FILE, LINEAGE_SYSTEM]
BRONZE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS
BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField(INGEST_MONTH, T.StringType()),
        T.StructField(INGESTED_AT, T.TimestampType()),
        T.StructField(LINEAGE_FILE, T.StringType()),
        T.StructField(LINEAGE_SYSTEM, T.StringType()),
    ]
)

DERIVED_COLUMNS = [EVENT_DATE, DURATION, FARE_PER_MILE]
SILVER_COLUMNS = RAW_COLUMNS + [INGEST_MONTH] + DERIVED_COLUMNS
SILVER_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField(INGEST_MONTH, T.StringType()),
        T.StructField(EVENT_DATE, T.DateType()),
        T.StructField(DURATION, T.LongType()),
        T.StructField(FARE_PER_MILE, T.DoubleType()),
    ]
)

# Zone lookup as delivered (all text) and the pickup-side labels it becomes.
ZONE_KEY = "LocationID"
ZONE_LABELS = ["Borough", "Zone", "service_zone"]
PICKUP_LABELS = ["pu_borough", "pu_zone", "pu_service_zone"]
UNKNOWN_LABEL = "UNKNOWN"

# Columns the per-zone gold job needs from silver.
ZONE_GOLD_INPUTS = [
    EVENT_DATE,
    PICKUP_ZONE,
    DISTANCE,
    DURATION,
    FARE,
    TIP,
    TOLLS,
    TOTAL,
    FARE_PER_MILE,
]
