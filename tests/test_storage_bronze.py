"""Partitioned writes, landing folders, pending files, bronze loads and repairs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.plans.layout import Layout
from tripmart.sources import landing, storage

D = dt.date
T = dt.datetime


def test_replace_partitions_keeps_other_days(spark, tmp_path):
    table = str(tmp_path / "t")
    first = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 2), 2), (D(2024, 1, 3), 3)], "event_date date, v int")
    storage.replace_partitions(first, table, "event_date")
    batch = spark.createDataFrame([(D(2024, 1, 2), 20), (D(2024, 1, 2), 21)], "event_date date, v int")
    storage.replace_partitions(batch, table, "event_date")
    storage.replace_partitions(batch, table, "event_date")
    got = sorted((r.event_date.day, r.v) for r in spark.read.parquet(table).collect())
    assert got == [(1, 1), (2, 20), (2, 21), (3, 3)]


def test_append_twice_stores_twice(spark, tmp_path):
    table = str(tmp_path / "t")
    batch = spark.createDataFrame([("2024-01", 1), ("2024-01", 1)], "ingest_month string, v int")
    storage.append_partitions(batch, table, "ingest_month")
    storage.append_partitions(batch, table, "ingest_month")
    df = storage.read_table(spark, table, batch.schema)
    assert df.count() == 4 and dict(df.dtypes)["ingest_month"] == "string"


def test_read_table_never_written_is_empty(spark, tmp_path):
    assert storage.read_table(spark, str(tmp_path / "missing"), S.BRONZE_SCHEMA, may_be_missing=True).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        storage.read_table(spark, str(tmp_path / "missing"), S.BRONZE_SCHEMA)


def _trip(pickup, dist=1.0, fare=5.0):
    """One made-up trip row in the raw layout."""
    return (2, pickup, pickup + dt.timedelta(minutes=5), 1, dist, 1, "N", 1, 2, 1, fare, 0.0, 0.5, 0.0, 0.0, 1.0,
            fare + 1.5, 2.5, 0.0)


@pytest.fixture()
def landing_root(spark, tmp_path):
    """A landing area with Parquet and CSV deliveries, a failed download and marker files (made up)."""
    root = tmp_path / "landing"
    jan = root / "ingest_month=2024-01"
    rows = [_trip(T(2024, 1, d, 10)) for d in (1, 2, 2)]
    spark.createDataFrame(rows, S.RAW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "stage"))
    part = next(p for p in os.listdir(tmp_path / "stage") if p.startswith("part-") and p.endswith(".parquet"))
    jan.mkdir(parents=True)
    os.rename(tmp_path / "stage" / part, jan / "trips-a.parquet")
    (jan / "trips-b.parquet").write_bytes(b"")
    (jan / "_SUCCESS").write_bytes(b"")
    header = ",".join(S.RAW_COLUMNS)
    swapped = header.replace("PULocationID,DOLocationID", "DOLocationID,PULocationID")
    (jan / "trips-c.csv").write_text(
        swapped + "\n"
        + "1,2024-01-05 10:00:00,2024-01-05 10:09:00,1.0,2.5,1,\"N\",7,8,1,9.0,0,0.5,1,0,1,12,2.5,0\r\n"
        + "\n"
        + "2,2024-01-06 10:00:00,2024-01-06 10:20:00,2\n"
    )
    feb = root / "ingest_month=2024-02"
    feb.mkdir()
    (feb / "trips-d.csv").write_text(header + "\n")
    return str(root)


def test_read_landing_parquet_skips_empty_and_other_files(spark, landing_root):
    df = landing.read_landing_parquet(spark, landing_root, "2024-01")
    assert df.count() == 3
    assert {r[S.SOURCE_FILE].rsplit("/", 1)[1] for r in df.select(S.SOURCE_FILE).collect()} == {"trips-a.parquet"}
    assert landing.read_landing_parquet(spark, landing_root, "2024-03") is None


def test_read_landing_csv_binds_by_position(spark, landing_root):
    rows = sorted(landing.read_landing_csv(spark, landing_root, "2024-01").collect(), key=lambda r: r.VendorID)
    assert len(rows) == 2
    assert rows[0].PULocationID == 7 and rows[0].DOLocationID == 8  # header names are ignored
    assert rows[0].passenger_count is None and rows[0].store_and_fwd_flag == "N" and rows[0].airport_fee == 0.0
    assert rows[1].passenger_count == 2 and rows[1].trip_distance is None


def test_listing_and_pending_files(spark, landing_root):
    listing = landing.list_files(spark, landing_root, uri="file:/data/landing/trips")
    loaded = spark.createDataFrame([("file:/data/landing/trips/ingest_month=2024-01/trips-c.csv",)] * 2, "source_file string")
    pending = {r.file_path.rsplit("/", 1)[1]: (r.ingest_month, r.file_format)
               for r in landing.pending_files(listing, loaded).collect()}
    assert pending == {"trips-a.parquet": ("2024-01", "parquet"), "trips-d.csv": ("2024-02", "csv")}


def test_landing_read_keeps_a_column_of_one_file(spark, tmp_path):
    folder = tmp_path / "landing" / "ingest_month=2024-01"
    for i, cols in enumerate(["a int", "a int, b int"]):
        part = tmp_path / f"part{i}"
        spark.createDataFrame([(1, 2)[: cols.count("int")]], cols).coalesce(1).write.parquet(str(part))
        folder.mkdir(parents=True, exist_ok=True)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet") and f.startswith("part-"))
        os.rename(part / name, folder / f"{i}.parquet")
    got = landing.read_landing_parquet(spark, str(tmp_path / "landing"), "2024-01")
    assert {(r.a, r.b) for r in got.collect()} == {(1, 2), (1, None)}


def test_read_landing_conformed_mixes_schemas_in_one_month(spark, tmp_path):
    """An older file (long ids, double counts, Airport_fee) beside a standard one, made up for the test."""
    folder = tmp_path / "landing" / "ingest_month=2024-01"
    folder.mkdir(parents=True)
    legacy = spark.createDataFrame([(2, T(2024, 1, 3, 9), 2.0, 7, 1.25)],
                                   "VendorID long, tpep_pickup_datetime timestamp_ntz, passenger_count double, "
                                   "PULocationID long, Airport_fee double")
    for name, df in [("old.parquet", legacy), ("new.parquet", spark.createDataFrame([_trip(T(2024, 1, 4, 9))], S.RAW_SCHEMA))]:
        stage = tmp_path / f"stage-{name}"
        df.coalesce(1).write.parquet(str(stage))
        part = next(p for p in os.listdir(stage) if p.startswith("part-") and p.endswith(".parquet"))
        os.rename(stage / part, folder / name)
    got = landing.read_landing_conformed(spark, str(tmp_path / "landing"), "2024-01")
    assert [f.dataType for f in got.schema.fields[:19]] == [f.dataType for f in S.RAW_SCHEMA.fields]
    rows = {r[S.SOURCE_FILE].rsplit("/", 1)[1]: r for r in got.collect()}
    assert rows["old.parquet"].passenger_count == 2 and rows["old.parquet"].airport_fee == 1.25
    assert rows["old.parquet"].PULocationID == 7 and rows["old.parquet"].trip_distance is None
    assert rows["new.parquet"].trip_distance == 1.0


def test_logical_path_spellings(spark):
    df = spark.createDataFrame([("file:/mnt/land/ingest_month=2024-01/a.parquet",), ("s3a://other/b.parquet",)], "p string")
    for root in ["/mnt/land", "/mnt/land/", "file:///mnt/land", "file:/mnt/land"]:
        got = [r.x for r in df.select(landing.logical_path(F.col("p"), root, "file:/data/landing/trips").alias("x")).collect()]
        assert got == ["file:/data/landing/trips/ingest_month=2024-01/a.parquet", "s3a://other/b.parquet"], root


def test_conflicting_schemas_are_found_without_opening_files_one_by_one(spark, tmp_path):
    for month, kind in (("2023-12", "long"), ("2024-01", "int")):
        rows = spark.range(16).select(F.col("id").cast(kind).alias("VendorID"), F.col("id").alias("n"))
        rows.repartitionByRange(16, "n").drop("n").write.parquet(str(tmp_path / month))
    files = [str(p) for p in sorted(tmp_path.glob("*/part-*.parquet"))]
    spark.sparkContext.setJobGroup("schemas", "schemas")
    try:
        found = landing.read_conformed_files(spark, files[::2] + files[1::2])
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("schemas"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r["VendorID"] for r in found.collect()) == sorted([*range(16)] * 2)
    assert found.schema["VendorID"].dataType.simpleString() == "int"
    assert jobs < len(files) / 2
