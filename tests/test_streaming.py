"""Streams give the batch jobs' results, across a stop and restart mid-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart import schema as S
from tripmart.operators.conform import with_lineage
from tripmart.operators.dimensions import zone_lookup
from tripmart.operators.metrics import summarise
from tripmart.plans.gold import labelled_trips, read_gold_daily, read_gold_zone
from tripmart.plans.layout import SILVER_TABLE_SCHEMA, Layout
from tripmart.plans.silver import clean, run_silver
from tripmart.sources import storage
from tripmart.streaming import bronze_stream, layers

T = dt.datetime
AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _trips(spark, month: str, day_shift: int = 0):
    """Made-up trips of one delivery month, with a late row from the month before and a NaN distance."""
    y, m = int(month[:4]), int(month[5:])
    rows = []
    for i in range(12):
        p = T(y, m, 1 + (i + day_shift) % 5, 8 + i % 10, i)
        rows.append((1 + i % 2, p, p + dt.timedelta(minutes=3 + i), 1, float(1 + i % 4), 1, "N", [1, 2, 999, None][i % 4],
                     3, 1, 5.0 + i, 0.0, 0.5, 1.0, 0.0, 1.0, 9.0 + i, 2.5, 0.0))
    tail = (2, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 1.0, 7.0, 2.5, 0.0)
    rows.append((2, T(y, m, 1) - dt.timedelta(days=2), T(y, m, 1), 1, 1.0, 1, "N", 1) + tail)
    rows.append((2, T(y, m, 2, 9), T(y, m, 2, 9, 30), 1, float("nan"), 1, "N", 1) + tail)
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def _bronze(spark, month):
    return with_lineage(_trips(spark, month), month, at=AT, source=F.lit(f"file:/x/{month}.parquet")).select(
        *S.BRONZE_COLUMNS
    )


def test_silver_stream_equals_batch_across_restart(spark, tmp_path):
    layout = Layout(str(tmp_path))
    storage.append_partitions(_bronze(spark, "2024-02"), layout.bronze, S.INGEST_MONTH)
    layers.run_to_end(layers.start_silver_stream(spark, layout.bronze, layout.silver_stream, layout.checkpoints + "/s"))
    storage.append_partitions(_bronze(spark, "2024-01"), layout.bronze, S.INGEST_MONTH)
    layers.run_to_end(layers.start_silver_stream(spark, layout.bronze, layout.silver_stream, layout.checkpoints + "/s"))
    layers.run_to_end(layers.start_silver_stream(spark, layout.bronze, layout.silver_stream, layout.checkpoints + "/s"))
    got = layers.read_back(spark, layout.silver_stream, SILVER_TABLE_SCHEMA)
    want = clean(_bronze(spark, "2024-02").unionByName(_bronze(spark, "2024-01"))).select(*SILVER_TABLE_SCHEMA.fieldNames())
    assert_same_rows(got.collect(), want.collect(), "silver stream")


def test_gold_streams_equal_batch_across_restart(spark, tmp_path):
    layout = Layout(str(tmp_path))
    zones = spark.createDataFrame([("1", "B", "Z1", "S"), ("2", "B", "Z2", None), ("2", "A", "Z0", "S")],
                                  "LocationID string, Borough string, Zone string, service_zone string")
    lookup = zone_lookup(zones)
    cols = SILVER_TABLE_SCHEMA.fieldNames()
    parts = [clean(_bronze(spark, "2024-01")).select(*cols), clean(_bronze(spark, "2024-01").withColumn(
        S.FARE, F.col(S.FARE) + 1)).select(*cols)]
    for part in parts:
        storage.append_partitions(part, layout.silver, S.EVENT_DATE)
        layers.run_to_end(layers.start_gold_daily_stream(spark, layout.silver, layout.gold_daily, layout.checkpoints + "/d",
                                                         append_only=True))
        layers.run_to_end(layers.start_gold_zone_stream(spark, layout.silver, lookup, layout.gold_zone,
                                                        layout.checkpoints + "/z", append_only=True))
    silver = parts[0].unionByName(parts[1])
    assert_same_rows(read_gold_daily(spark, layout).collect(), summarise(silver, [S.EVENT_DATE]).collect(), "daily")
    want_zone = summarise(labelled_trips(silver, lookup), [S.EVENT_DATE, *S.PICKUP_LABELS])
    assert_same_rows(read_gold_zone(spark, layout).collect(), want_zone.collect(), "zone")


def test_bronze_stream_loads_each_file_once(spark, tmp_path):
    root = tmp_path / "landing"
    layout = Layout(str(tmp_path / "mart"))

    def deliver(month, name):
        stage = tmp_path / f"stage-{month}-{name}"
        _trips(spark, month).coalesce(1).write.parquet(str(stage))
        part = next(p for p in os.listdir(stage) if p.startswith("part-") and p.endswith(".parquet"))
        (root / f"ingest_month={month}").mkdir(parents=True, exist_ok=True)
        os.rename(stage / part, root / f"ingest_month={month}" / name)

    deliver("2024-01", "a.parquet")
    (root / "ingest_month=2024-01" / "empty.parquet").write_bytes(b"")
    log = spark.createDataFrame([("file:/data/landing/trips/ingest_month=2024-01/a.parquet",)], "source_file string")
    deliver("2024-01", "b.parquet")

    def run():
        q = bronze_stream.start_bronze_stream(spark, str(root), layout, uri="file:/data/landing/trips", log=log,
                                              max_files_per_trigger=1)
        layers.run_to_end(q)

    run()
    deliver("2024-02", "c d.parquet")
    run()
    run()
    bronze = storage.read_table(spark, layout.bronze, S.BRONZE_SCHEMA)
    per_file = {r[S.LINEAGE_FILE].rsplit("/", 1)[1]: r["count"] for r in bronze.groupBy(S.LINEAGE_FILE).count().collect()}
    assert per_file == {"b.parquet": 14, "c%20d.parquet": 14}
    months = {r[S.INGEST_MONTH] for r in bronze.select(S.INGEST_MONTH).distinct().collect()}
    assert months == {"2024-01", "2024-02"}


def test_streamed_and_batch_silver_keep_apart(spark, tmp_path):
    layout = Layout(str(tmp_path))
    storage.append_partitions(_bronze(spark, "2024-01"), layout.bronze, S.INGEST_MONTH)
    layers.run_to_end(layers.start_silver_stream(spark, layout.bronze, layout.silver, layout.checkpoints + "/s"))
    with pytest.raises(ValueError, match="written by a stream"):
        run_silver(spark, layout, "2024-01")
    batch = Layout(str(tmp_path / "batch"))
    storage.append_partitions(_bronze(spark, "2024-01"), batch.bronze, S.INGEST_MONTH)
    run_silver(spark, batch, "2024-01")
    with pytest.raises(ValueError, match="not written by a stream"):
        layers.start_gold_daily_stream(spark, batch.silver, batch.gold_daily, batch.checkpoints + "/d")
    with pytest.raises(ValueError, match="batch jobs"):
        layers.start_silver_stream(spark, batch.bronze, batch.silver, batch.checkpoints + "/s")
