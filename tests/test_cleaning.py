"""Cleaning rules, derived columns, rejects and quality checks on hand-made trips."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import plan_text
from tripmart import schema as S
from tripmart.operators import audits, rules
from tripmart.plans.silver import clean

T = dt.datetime
NAN = float("nan")

# Made-up trips, one per edge case:
# (case, pickup, dropoff, distance, fare, expected (date, minutes, rate) or the first failed rule)
EDGE_ROWS = [
    ("ordinary", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 12, 30), 3.0, 10.0, (dt.date(2024, 1, 10), 12, 3.333)),
    ("no pickup", None, T(2024, 1, 10, 10, 10), 2.0, 10.0, "no_pickup"),
    ("no dropoff", T(2024, 1, 10, 10, 0), None, 2.0, 10.0, "no_dropoff"),
    ("zero distance", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 10), 0.0, 10.0, "bad_distance"),
    ("null distance", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 10), None, 10.0, "bad_distance"),
    ("nan distance", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 10), NAN, 10.0, (dt.date(2024, 1, 10), 10, NAN)),
    ("refund", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 10), 2.0, -2.5, "bad_fare"),
    ("null fare", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 10), 2.0, None, "bad_fare"),
    ("free trip", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 10), 2.0, 0.0, (dt.date(2024, 1, 10), 10, 0.0)),
    ("starts last month", T(2023, 12, 31, 23, 59), T(2024, 1, 1, 0, 10), 2.0, 10.0, "wrong_month"),
    ("ends next month", T(2024, 1, 31, 23, 55), T(2024, 2, 1, 0, 5), 2.0, 10.0, (dt.date(2024, 1, 31), 10, 5.0)),
    ("two seconds", T(2024, 1, 10, 10, 0, 59), T(2024, 1, 10, 10, 1, 1), 2.0, 10.0, "short_duration"),
    ("one minute", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 1), 2.0, 10.0, (dt.date(2024, 1, 10), 1, 5.0)),
    ("reversed", T(2024, 1, 10, 10, 10), T(2024, 1, 10, 10, 0), 2.0, 10.0, "short_duration"),
    ("rounding tie", T(2024, 1, 10, 10, 0), T(2024, 1, 10, 10, 10), 1.0, 0.5005, (dt.date(2024, 1, 10), 10, 0.501)),
    ("far-off year", T(2009, 1, 10, 10, 0), T(2009, 1, 10, 10, 10), 1.0, 5.0, "wrong_month"),
]


@pytest.fixture(scope="module")
def edge(spark):
    data = [(c, p, d, dist, fare, "2024-01") for c, p, d, dist, fare, _ in EDGE_ROWS]
    schema = f"case string, {S.PICKUP} timestamp_ntz, {S.DROPOFF} timestamp_ntz, {S.DISTANCE} double, {S.FARE} double, {S.INGEST_MONTH} string"
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("month", [None, "2024-01"])
def test_clean_keeps_exactly_the_valid_rows(edge, month):
    got = {r["case"]: r for r in clean(edge, month).collect()}
    for case, *_, want in EDGE_ROWS:
        if isinstance(want, str):
            assert case not in got, case
            continue
        r = got[case]
        assert r[S.EVENT_DATE] == want[0] and r[S.DURATION] == want[1], case
        if math.isnan(want[2]):
            assert math.isnan(r[S.FARE_PER_MILE])
        else:
            assert r[S.FARE_PER_MILE] == want[2], case


def test_reject_reason_is_first_failed_rule(edge):
    got = {r["case"]: r.reject_reason for r in audits.with_reject_reason(edge).collect()}
    for case, *_, want in EDGE_ROWS:
        assert got[case] == (want if isinstance(want, str) else None), case


def test_quarantine_and_silver_partition_the_raw_rows(edge):
    kept = clean(edge).count()
    rejected = audits.quarantine(edge).count()
    assert kept + rejected == edge.count()
    by_reason = {(r.ingest_month, r.reason): r.row_count for r in audits.rejects_by_rule(edge).collect()}
    assert by_reason[("2024-01", "kept")] == kept
    assert sum(by_reason.values()) == edge.count()


def test_month_filter_pushes_to_parquet(spark, sf0001):
    from tripmart.sources import tables

    plan = plan_text(clean(tables.trip_records(spark, sf0001), "2024-02"))
    assert "GreaterThan(trip_distance,0.0)" in plan and "GreaterThanOrEqual(fare_amount,0.0)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_lenient_and_strict_checks(spark, edge):
    lenient = {r.check: r.violations for r in rules.count_matches(edge, rules.lenient_checks(), "check").collect()}
    assert lenient == {"null_pickup": 1, "null_dropoff": 1, "nonpositive_distance": 1, "negative_fare": 1,
                       "nonpositive_duration": 2}
    silver = clean(edge)
    strict = {r.rule: (r.violations, r.passed) for r in rules.gate(silver, rules.strict_checks()).collect()}
    assert strict["nonpositive_distance"] == (1, False)  # the NaN distance
    assert strict["null_pickup"] == (0, True) and strict["nonpositive_duration"] == (0, True)
    on_silver = rules.count_matches(silver, rules.lenient_checks(), "check").collect()
    assert all(r.violations == 0 for r in on_silver)
