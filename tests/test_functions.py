"""Column functions: minutes, rounding, exact aggregates, key and CSV parsing."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.numeric import exact_mean, exact_sum, percentiles, ratio
from tripmart.functions.parsing import csv_field_count, parse_csv_line, parse_int_key
from tripmart.functions.timefns import minutes_between, month_bounds, month_label

T = dt.datetime


def test_minutes_truncate_toward_zero(spark):
    rows = [
        (T(2024, 1, 10, 10, 0, 59), T(2024, 1, 10, 10, 1, 1), 0),
        (T(2024, 1, 10, 10, 0, 0), T(2024, 1, 10, 10, 1, 59), 1),
        (T(2024, 1, 10, 10, 1, 30), T(2024, 1, 10, 10, 0, 0), -1),
        (T(2024, 1, 10, 10, 0, 0), T(2024, 1, 10, 10, 1, 0), 1),
        (T(2024, 1, 1, 10, 0, 0), T(2024, 1, 3, 11, 5, 0), 2945),
        (None, T(2024, 1, 3, 11, 5, 0), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want long")
    got = df.select(minutes_between("a", "b").alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


def test_minutes_ignore_daylight_saving(spark):
    """Wall-clock minutes stay wall-clock whatever the session time zone."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(T(2024, 3, 10, 1, 50), T(2024, 3, 10, 2, 10))], "a timestamp_ntz, b timestamp_ntz")
        r = df.select(minutes_between("a", "b").alias("m"), month_label("a").alias("mon")).first()
        assert r.m == 20 and r.mon == "2024-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_month_bounds_and_validation():
    assert month_bounds("2024-12") == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    for bad in ["2024-13", "2024-1", "24-01", "", None]:
        with pytest.raises(ValueError):
            month_bounds(bad)


def test_ratio_rounds_half_up_on_shortest_decimal(spark):
    rows = [(0.5005, 1.0), (10.0, 3.0), (10.0, 0.0), (None, 1.0), (1.0, float("nan")), (-2.5, 2.0)]
    df = spark.createDataFrame(rows, "f double, d double")
    got = [r.x for r in df.select(ratio("f", "d", 3).alias("x")).collect()]
    assert got[0] == 0.501 and got[1] == 3.333 and got[2] is None and got[3] is None
    assert math.isnan(got[4]) and got[5] == -1.25


def test_exact_sum_and_mean(spark):
    rows = [("a", 0.005), ("a", 0.0), ("b", 1.005), ("b", None), ("c", None), ("d", float("nan")), ("d", 1.0),
            ("e", 0.1), ("e", 0.2), ("f", -1.005), ("g", 1.0), ("g", 2.0), ("g", 2.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r for r in df.groupBy("k").agg(exact_sum("x", 2).alias("s"), exact_mean("x", 2).alias("m")).collect()}
    assert got["a"].s == 0.01 and got["a"].m == 0.0  # mean 0.0025 rounds to 0.00
    assert got["b"].s == 1.01 and got["b"].m == 1.01
    assert got["c"].s is None and got["c"].m is None
    assert math.isnan(got["d"].s) and math.isnan(got["d"].m)
    assert got["e"].s == 0.3 and got["e"].m == 0.15
    assert got["f"].s == -1.01 and got["f"].m == -1.01
    assert got["g"].m == 1.67


def test_percentiles_are_observed_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    assert df.agg(percentiles("x", [0.5, 0.95]).alias("p")).first().p == [2.0, 4.0]
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    p = nan.agg(percentiles("x", [0.5, 0.95]).alias("p")).first().p
    assert p[0] == 1.0 and math.isnan(p[1])


@pytest.mark.parametrize("tasks", [4, 16])
@pytest.mark.parametrize("n", [6_000, 9_900, 19_000, 29_000])
def test_percentile_rank_error_within_bound(spark, n, tasks):
    """Against a brute-force rank the answer is within n/10000 ranks, also where partial sketches merge."""
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("double").alias("x")).repartition(tasks)
    p = df.agg(percentiles("x", [0.5, 0.95, 0.99]).alias("p")).first().p
    for prob, got in zip([0.5, 0.95, 0.99], p):
        assert abs(int(got) + 1 - prob * n) <= max(1, n / 10_000)


def test_large_amounts_add_up(spark):
    df = spark.createDataFrame([(1e19,), (2.5,), (None,), (3e19,)], "x double")
    assert tuple(df.agg(exact_sum("x", 2), exact_mean("x", 2)).first()) == pytest.approx((4e19, 4e19 / 3))


def test_parse_int_key(spark):
    vals = [" 42", "42", "+7", "-3", "1.5", "abc", "", None, "99999999999", "4 2", "42\n"]
    df = spark.createDataFrame([(v,) for v in vals], "k string")
    got = [r.k for r in df.select(parse_int_key("k").alias("k")).collect()]
    assert got == [42, 42, 7, -3, None, None, None, None, None, None, None]


def test_parse_csv_line_by_position(spark):
    # Made-up CSV lines in the delivery layout, several deliberately malformed.
    good = "2,2024-03-05 20:26:23,2024-03-05 20:37:03,1,2.73,1,N,126,44,1,14.92,0.0,0.5,0.0,0.0,1.0,18.92,2.5,0.0"
    lines = [
        good,
        good.replace(",1,2.73,", ",2.0,2.73,") + "\r",  # 1.0-style count and CRLF ending
        "2,2024-03-21 12:30:41,2024-03-21 12:34:59,1",  # short row
        good + ",extra,fields",
        good.replace(",N,", ',"N",').replace(",2.73,", ",nan,"),
        "#junk line; made up for the test",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(parse_csv_line("line", S.RAW_SCHEMA).alias("r"), csv_field_count("line").alias("n")).collect()
    r0, r1, r2, r3, r4, r5 = [r.r for r in rows]
    assert r0.VendorID == 2 and r0.trip_distance == 2.73 and r0.airport_fee == 0.0
    assert r1.passenger_count is None and r1.airport_fee == 0.0
    assert r2.passenger_count == 1 and r2.trip_distance is None and r2.airport_fee is None
    assert r3 == r0
    assert r4.store_and_fwd_flag == "N" and r4.trip_distance is None
    assert all(v is None for v in r5)
    assert [r.n for r in rows] == [19, 19, 4, 21, 19, 1]
