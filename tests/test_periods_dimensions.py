"""Period slices and lookup preparation, enrichment and audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import plan_text
from tripmart import schema as S
from tripmart.operators import dimensions
from tripmart.operators.conform import conform, require_columns
from tripmart.operators.periods import Period, slice_period

D = dt.date


@pytest.fixture(scope="module")
def days(spark):
    return spark.createDataFrame([(D(2024, 1, d),) for d in range(1, 32)] + [(D(2024, 2, 1),)], "event_date date")


def test_period_precedence(days):
    assert slice_period(days, day="2024-01-05", start="2024-01-01", end="2024-01-10", month="2024-02").count() == 1
    assert slice_period(days, start="2024-01-01", end="2024-01-10", month="2024-02").count() == 10
    assert slice_period(days, month="2024-02").count() == 1
    assert slice_period(days).count() == 32
    assert slice_period(days, start="2024-01-10", end="2024-01-01").count() == 0


@pytest.mark.parametrize("kwargs", [{"start": "2024-01-01"}, {"end": "2024-01-01"}, {"day": "2024-1-5"},
                                    {"month": "2024-13"}, {"start": "2024-01-01", "end": "Jan 5"}])
def test_period_rejects_half_ranges_and_bad_values(kwargs):
    with pytest.raises(ValueError):
        Period.choose(**kwargs)


def test_month_slice_prunes_partitions(spark, tmp_path):
    df = spark.createDataFrame([(D(2024, 1, 5), 1), (D(2024, 2, 5), 2)], "event_date date, v int")
    df.write.partitionBy("event_date").parquet(str(tmp_path / "t"))
    sliced = slice_period(spark.read.parquet(str(tmp_path / "t")), month="2024-02")
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(sliced)
    assert [r.v for r in sliced.collect()] == [2]


# Made-up zone rows covering each kind of dirty key.
ZONES = [
    ("1", "Bronx", "Alpha", "Boro Zone"),
    ("3", "Queens", "Zeta", "Boro Zone"),
    ("3", "Queens", "Beta", None),
    (" 42", "Bronx", "Gamma", "Boro Zone"),
    ("42", "Bronx", "Gamma", "Boro Zone"),
    ("56", "Bronx", "Shared", "Boro Zone"),
    ("57", "Bronx", "Shared", "Boro Zone"),
    ("abc", "Bronx", "Bad", "Boro Zone"),
    ("1.5", "Bronx", "Fraction", "Boro Zone"),
    (None, "Bronx", "None", "Boro Zone"),
    ("264", "Unknown", "N/A", "N/A"),
    ("77", None, "Nulls", None),
]


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, "LocationID string, Borough string, Zone string, service_zone string")


def test_lookup_preparation(zones):
    projected = dimensions.prepare_dimension(zones)
    assert projected.count() == len(ZONES)
    lookup = {r.LocationID: r for r in dimensions.zone_lookup(zones).collect()}
    assert sorted(lookup) == [1, 3, 42, 56, 57, 77, 264]
    assert lookup[3].pu_zone == "Beta" and lookup[3].pu_service_zone is None  # smallest labels win


def test_enrich_keeps_every_trip_and_fills_unknown(spark, zones):
    trips = spark.createDataFrame([(1,), (3,), (3,), (999,), (None,), (77,), (264,)], "PULocationID int")
    lookup = dimensions.zone_lookup(zones)
    joined = dimensions.enrich(trips, lookup)
    assert joined.count() == 7 and "LocationID" not in joined.columns
    filled = {(r.PULocationID, r.pu_borough, r.pu_zone, r.pu_service_zone) for r in dimensions.fill_labels(joined).collect()}
    assert (999, "UNKNOWN", "UNKNOWN", "UNKNOWN") in filled
    assert (None, "UNKNOWN", "UNKNOWN", "UNKNOWN") in filled
    assert (77, "UNKNOWN", "Nulls", "UNKNOWN") in filled
    assert (264, "Unknown", "N/A", "N/A") in filled
    assert "BroadcastHashJoin" in plan_text(joined)


def _hints(df) -> str:
    """The analysed plan, which names broadcast hints; Spark may still broadcast a tiny table by itself."""
    return df._jdf.queryExecution().analyzed().toString()


def test_enrich_without_broadcast_beyond_bound(spark, zones):
    trips = spark.createDataFrame([(1,), (3,)], "PULocationID int")
    joined = dimensions.enrich(trips, dimensions.zone_lookup(zones), max_broadcast_rows=0)
    assert joined.count() == 2 and "ResolvedHint" not in _hints(joined)


def test_unmatched_keys(spark, zones):
    trips = spark.createDataFrame([(1,), (999,), (999,), (None,), (264,)], "PULocationID int")
    got = {r.PULocationID: r.trip_count for r in dimensions.unmatched_keys(trips, dimensions.zone_lookup(zones)).collect()}
    assert got == {999: 2, None: 1}


def test_audit_and_label_merges(zones):
    issues = [(r.LocationID, r.issue) for r in dimensions.audit_keys(zones).collect()]
    assert sorted(issues, key=str) == sorted(
        [("3", "duplicate_key"), ("3", "duplicate_key"), (" 42", "duplicate_key"), ("42", "duplicate_key"),
         ("abc", "bad_key"), ("1.5", "bad_key"), (None, "null_key")], key=str)
    merges = dimensions.label_merges(dimensions.fill_labels(dimensions.zone_lookup(zones))).collect()
    assert [(r.pu_zone, r.location_ids, r.id_count) for r in merges] == [("Shared", [56, 57], 2)]


def test_conform_by_name(spark):
    legacy = spark.createDataFrame(
        [(2, 1.0, 2.5, 99, 0.5), (1, None, 3.0, 4_000_000_000, None)],
        "VendorID long, passenger_count double, RatecodeID double, PULocationID long, Airport_fee double",
    )
    out = conform(legacy).collect()
    assert [f.name for f in conform(legacy).schema.fields] == S.RAW_COLUMNS
    assert out[0].VendorID == 2 and out[0].passenger_count == 1 and out[0].RatecodeID is None
    assert out[0].airport_fee == 0.5 and out[0].trip_distance is None
    assert out[1].PULocationID is None


def test_require_columns_lists_missing_sorted(spark):
    df = spark.createDataFrame([(1, 2.0)], "PULocationID int, fare_amount double")
    with pytest.raises(ValueError, match="event_date, fare_per_mile, tip_amount"):
        require_columns(df)
    ok = spark.createDataFrame([tuple([None] * 9)], ", ".join(f"{c} string" for c in S.ZONE_GOLD_INPUTS))
    assert require_columns(ok.withColumn("extra", F.lit(1))).columns == S.ZONE_GOLD_INPUTS


def test_broadcast_bound_counts_rows_and_bytes(spark, zones):
    lookup = dimensions.zone_lookup(zones)
    rows, size = dimensions.broadcast_size(lookup)
    assert rows == 7 and size > 7 * 20
    assert "BroadcastHashJoin" in plan_text(spark.range(3).join(dimensions.checked_broadcast(lookup), F.col("id") == F.col("LocationID")))
    wide = dimensions.checked_broadcast(lookup, max_bytes=size - 1)
    trips = spark.createDataFrame([(1,), (3,)], "PULocationID int")
    assert dimensions.enrich(trips, lookup, max_broadcast_rows=0).count() == 2
    assert wide.count() == 7 and "ResolvedHint" not in _hints(wide)
    assert "ResolvedHint" in _hints(dimensions.checked_broadcast(lookup, max_bytes=size))
