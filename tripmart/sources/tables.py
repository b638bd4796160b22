"""The delivered input tables, one Parquet file or folder each under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
LEGACY_TRIP_RECORDS = "legacy_trip_records"
TRIP_CSV_LINES = "trip_csv_lines"
LANDING_FILES = "landing_files"
BRONZE_LOADS = "bronze_loads"
TAXI_ZONES = "taxi_zones"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw Parquet-delivered trips with their delivery month and source file."""
    return read(spark, root, TRIP_RECORDS)


def legacy_trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips delivered under the older schema (long ids, double counts)."""
    return read(spark, root, LEGACY_TRIP_RECORDS)


def trip_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of CSV-delivered trip files: (source_file, line_no, line)."""
    return read(spark, root, TRIP_CSV_LINES)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the landing folders: (file_path, size_bytes, modified_at)."""
    return read(spark, root, LANDING_FILES)


def bronze_loads(spark: SparkSession, root: str) -> DataFrame:
    """Log of files appended to bronze: one row per file per load run."""
    return read(spark, root, BRONZE_LOADS)


def taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup as read from its CSV: every column text."""
    return read(spark, root, TAXI_ZONES)
