"""Monthly refresh: reruns change nothing, other months stay untouched, drifted types conform."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart import schema as S
from tripmart.operators.conform import conform
from tripmart.operators.dimensions import zone_lookup
from tripmart.plans.gold import read_gold_daily, read_gold_zone
from tripmart.plans.layout import QUALITY_SCHEMA, Layout
from tripmart.plans.refresh import QualityGateFailed, backfill, refresh_month
from tripmart.plans.silver import read_silver
from tripmart.sources import storage

T = dt.datetime
ROOT = "file:/landing"


def _rows(month: str, n: int):
    y, m = int(month[:4]), int(month[5:])
    out = []
    for i in range(n):
        p = T(y, m, 1 + i % 3, 9, i)
        out.append((1, p, p + dt.timedelta(minutes=4 + i), 1, 1.0 + i, 1, "N", 1 + i % 2, 3, 1, 4.0 + i,
                    0.0, 0.5, 1.0, 0.0, 1.0, 7.0 + i, 2.5, 0.0))
    return out


def _inputs(spark):
    """Made-up deliveries: January under the older schema (long ids, double counts), February standard."""
    jan_file, feb_file = f"{ROOT}/ingest_month=2024-01/a.parquet", f"{ROOT}/ingest_month=2024-02/b.parquet"
    legacy_schema = ("VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                     "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
                     "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, "
                     "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
                     "total_amount double, congestion_surcharge double, Airport_fee double")
    jan = spark.createDataFrame([tuple(float(v) if i in (3, 5) else v for i, v in enumerate(r))
                                 for r in _rows("2024-01", 6)], legacy_schema).withColumn(S.SOURCE_FILE, F.lit(jan_file))
    feb = spark.createDataFrame(_rows("2024-02", 5), S.RAW_SCHEMA).withColumn(S.SOURCE_FILE, F.lit(feb_file))
    raw = conform(jan, keep=[S.SOURCE_FILE]).unionByName(conform(feb, keep=[S.SOURCE_FILE]))
    listing = spark.createDataFrame([(jan_file, 10), (feb_file, 10), (f"{ROOT}/ingest_month=2024-02/_SUCCESS", 0)],
                                    "file_path string, size_bytes long")
    zones = zone_lookup(spark.createDataFrame([("1", "B", "Z1", "S"), ("2", "B", "Z2", "S")],
                                              "LocationID string, Borough string, Zone string, service_zone string"))
    return raw, listing, zones


def _snapshot(spark, layout):
    return {
        "bronze": storage.read_table(spark, layout.bronze, S.BRONZE_SCHEMA).drop(S.INGESTED_AT).collect(),
        "silver": read_silver(spark, layout).drop(S.INGESTED_AT).collect(),
        "daily": read_gold_daily(spark, layout).collect(),
        "zone": read_gold_zone(spark, layout).collect(),
    }


def test_refresh_is_idempotent_and_month_local(spark, tmp_path):
    layout = Layout(str(tmp_path / "mart"))
    raw, listing, zones = _inputs(spark)
    jan = refresh_month(spark, layout, "2024-01", raw, listing, zones)
    assert jan.count() > 0 and {r.event_date.month for r in jan.collect()} == {1}
    refresh_month(spark, layout, "2024-02", raw, listing, zones)
    before = _snapshot(spark, layout)
    assert len(before["bronze"]) == 11
    refresh_month(spark, layout, "2024-01", raw, listing, zones)
    after = _snapshot(spark, layout)
    for k in before:
        assert_same_rows(after[k], before[k], k)
    empty = refresh_month(spark, layout, "2024-03", raw, listing, zones)
    assert empty.count() == 0
    for k, rows in _snapshot(spark, layout).items():
        assert_same_rows(rows, before[k], k)
    gate = storage.read_table(spark, layout.quality, QUALITY_SCHEMA)
    assert gate.groupBy(S.INGEST_MONTH).count().orderBy(S.INGEST_MONTH).collect()[0]["count"] == 5


def test_backfill_equals_refreshes_and_survives_restart(spark, tmp_path):
    raw, listing, zones = _inputs(spark)
    once = Layout(str(tmp_path / "once"))
    full = backfill(spark, once, raw, listing, zones).collect()
    twice = Layout(str(tmp_path / "twice"))
    refresh_month(spark, twice, "2024-01", raw, listing, zones)
    again = backfill(spark, twice, raw, listing, zones).collect()
    assert_same_rows(again, full, "backfill after a partial run")
    assert sum(r.trip_count for r in full) == 11


def test_failed_gate_stops_before_gold(spark, tmp_path):
    raw, listing, zones = _inputs(spark)
    nan_row = raw.where(F.col(S.SOURCE_FILE).contains("2024-02")).limit(1).withColumn(S.DISTANCE, F.lit(float("nan")))
    layout = Layout(str(tmp_path / "mart"))
    with pytest.raises(QualityGateFailed, match="nonpositive_distance"):
        refresh_month(spark, layout, "2024-02", raw.unionByName(nan_row), listing, zones, require_gate=True)
    assert not storage.path_exists(spark, layout.gold_daily)
    gate = storage.read_table(spark, layout.quality, QUALITY_SCHEMA).where("rule = 'nonpositive_distance'").first()
    assert gate.violations == 1 and gate.passed is False


def test_rebalanced_silver_holds_the_same_rows(spark, tmp_path):
    raw, listing, zones = _inputs(spark)
    plain, balanced = Layout(str(tmp_path / "plain")), Layout(str(tmp_path / "balanced"))
    refresh_month(spark, plain, "2024-02", raw, listing, zones, rebalance_silver=False)
    refresh_month(spark, balanced, "2024-02", raw, listing, zones)
    assert_same_rows(read_silver(spark, balanced).drop(S.INGESTED_AT).collect(),
                     read_silver(spark, plain).drop(S.INGESTED_AT).collect(), "silver")
