"""Trend reports against brute-force versions over the collected silver rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tripmart import schema as S
from tripmart.operators.audits import stale_days
from tripmart.plans import catalog, trends

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    return catalog.silver(spark, sf0001).collect()


def _mean(values):
    return math.fsum(values) / len(values) if values else None


def test_hourly_fleet_load(spark, sf0001, silver):
    first, last = (f(r.event_date for r in silver) for f in (min, max))
    hours = [dt.datetime.combine(first, dt.time()) + i * HOUR for i in range(24 * ((last - first).days + 1))]
    started, busy, used = Counter(), Counter(), defaultdict(dt.timedelta)
    for r in silver:
        start, end = r[S.PICKUP], r[S.DROPOFF]
        hour = start.replace(minute=0, second=0, microsecond=0)
        started[hour] += 1
        while hour < end:
            busy[hour] += 1
            used[hour] += min(end, hour + HOUR) - max(start, hour)
            hour += HOUR
    got = trends.hourly_fleet_load(spark, sf0001).collect()
    assert_same_rows(got, [(h, started[h], busy[h], used[h] / HOUR) for h in hours], "fleet load")


def test_distance_outliers(spark, sf0001, silver):
    days = defaultdict(list)
    for r in silver:
        odd = math.isnan(r.trip_distance) or r.trip_distance * 3600 > 100 * (r[S.DROPOFF] - r[S.PICKUP]).total_seconds()
        days[r.event_date].append((r.trip_distance, odd))
    expected = [(d, len(v), sum(o for _, o in v), _mean([x for x, _ in v]), _mean([x for x, o in v if not o]))
                for d, v in days.items()]
    assert_same_rows(trends.distance_outlier_impact(spark, sf0001).collect(), expected, "outliers")


def test_monthly_zone_flows(spark, sf0001, silver):
    zones = {r.LocationID: (r.pu_borough or "UNKNOWN", r.pu_zone or "UNKNOWN") for r in catalog.lookup(spark, sf0001).collect()}
    label = lambda key: zones.get(key, ("UNKNOWN", "UNKNOWN"))
    flows = defaultdict(list)
    for r in silver:
        flows[f"{r.event_date:%Y-%m}", *label(r.PULocationID), *label(r.DOLocationID)].append(r)
    expected = []
    for (month, a, b, c, d), rows in flows.items():
        amounts = [r.total_amount for r in rows if r.total_amount is not None]
        expected.append((month, a, b, c, d, len(rows), len(flows.get((month, c, d, a, b), ())),
                         math.fsum(amounts) if amounts else None, _mean([r.trip_distance for r in rows]),
                         _mean([r.trip_duration_minutes for r in rows])))
    assert_same_rows(trends.monthly_zone_flows(spark, sf0001).collect(), expected, "flows")


def test_zone_volume_check(spark, sf0001):
    counts = Counter(tuple(r) for r in catalog.labelled_silver(spark, sf0001).select(*S.PICKUP_LABELS, S.EVENT_DATE).collect())
    first, last = (f(k[3] for k in counts) for f in (min, max))
    expected = []
    for zone in {k[:3] for k in counts}:
        for i in range((last - first).days + 1):
            day = first + dt.timedelta(days=i)
            usual = sum(counts[*zone, day - dt.timedelta(days=7 * k)] for k in (1, 2, 3, 4)) / 4 if i >= 28 else None
            n = counts[*zone, day]
            expected.append((day, *zone, n, usual, None if usual is None else n - usual))
    assert_same_rows(trends.zone_volume_check(spark, sf0001).collect(), expected, "zone volume")


def test_stale_days(spark):
    stored = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 1, 2, 3, 3)], "event_date date")
    current = stored.where("event_date < '2024-01-03'")
    assert [tuple(r) for r in stale_days({"silver": stored}, current).collect()] == [("silver", dt.date(2024, 1, 3), 2)]
    assert stale_days({"silver": stored, "gold": current}, stored).count() == 0
