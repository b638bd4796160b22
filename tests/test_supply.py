"""Supply reports, stored summaries and reject patterns against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tripmart import schema as S
from tripmart.operators.audits import with_reject_reason
from tripmart.plans import catalog, gold, supply
from tripmart.plans.layout import Layout
from tripmart.sources import tables
from tripmart.sources.storage import scratch_path

DAY = dt.timedelta(days=1)
TRIP = f"{S.PICKUP} timestamp_ntz, {S.DROPOFF} timestamp_ntz, {S.PICKUP_ZONE} int, {S.DROPOFF_ZONE} int"


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-{text}")


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    return catalog.silver(spark, sf0001).collect()


def _waits(trips):
    pickups, waits = defaultdict(list), defaultdict(list)
    for up, _, here, _ in trips:
        pickups[here].append(up)
    for times in pickups.values():
        times.sort()
    for _, down, _, there in trips:
        if there is not None:
            i = bisect_left(pickups[there], down)
            waits[there, down.hour].append((pickups[there][i] - down) / dt.timedelta(minutes=1) if i < len(pickups[there]) else None)
    for (zone, hour), found in waits.items():
        met = [w for w in found if w is not None]
        yield zone, hour, len(found), len(met), math.fsum(met) / len(met) if met else None


def test_next_pickup_wait(spark, sf0001, silver):
    expected = list(_waits([(r[S.PICKUP], r[S.DROPOFF], r[S.PICKUP_ZONE], r[S.DROPOFF_ZONE]) for r in silver]))
    assert_same_rows(supply.next_pickup_wait(spark, sf0001).collect(), expected, "waits")


def test_waits_of_odd_trips(spark):
    """A pickup at the moment of the dropoff, one days later, none at all, repeated trips and unknown zones."""
    trips = [(_at("01 08:00"), _at("01 08:30"), 1, 2), (_at("01 08:30"), _at("01 09:10:00.5"), 2, 1),
             (_at("01 08:30"), _at("01 09:10:00.5"), 2, 1), (_at("09 23:00"), _at("10 01:00"), 1, 3),
             (_at("09 23:00"), _at("10 01:00"), None, None)]
    assert_same_rows(supply.pickup_waits(spark.createDataFrame(trips, TRIP)).collect(), list(_waits(trips)), "odd waits")
    assert supply.pickup_waits(spark.createDataFrame([], TRIP)).count() == 0


def _peaks(trips):
    """The level after every start, and at every midnight, of each place."""
    places = defaultdict(list)
    for up, down, *place in trips:
        places[tuple(place)].append((up, down))
    for place, spans in places.items():
        moments = {up for up, _ in spans}
        for up, down in spans:
            midnight = dt.datetime.combine(up, dt.time()) + DAY
            while midnight < down:
                moments.add(midnight)
                midnight += DAY
        best = {}
        for at in sorted(moments):
            level = sum(up <= at < down for up, down in spans)
            if level > best.get(at.date(), (0,))[0]:
                best[at.date()] = (level, at)
        for day, peak in best.items():
            yield day, *place, *peak


def test_peak_fleet_by_zone(spark, sf0001):
    trips = catalog.labelled_silver(spark, sf0001).select(S.PICKUP, S.DROPOFF, *S.PICKUP_LABELS).collect()
    assert_same_rows(supply.peak_fleet_by_zone(spark, sf0001).collect(), list(_peaks(trips)), "peaks")


def test_peaks_around_midnight(spark):
    """Trips over several days, trips that end or start at midnight, and a taxi freed as another starts."""
    trips = [(_at("01 23:00"), _at("04 00:00"), 1), (_at("01 23:30"), _at("02 00:00"), 1), (_at("02 00:00"), _at("02 00:10"), 1),
             (_at("05 10:00"), _at("05 11:00"), 1), (_at("05 11:00"), _at("05 12:00"), 1), (_at("05 23:59"), _at("06 00:00"), 2),
             (_at("07 00:00"), _at("09 12:00"), 2), (_at("07 00:00"), _at("09 12:00"), 2)]
    frame = spark.createDataFrame([(*t, 0) for t in trips], TRIP)
    got = supply.peak_fleet(frame, [S.PICKUP_ZONE]).collect()
    assert_same_rows(got, list(_peaks(trips)), "midnight peaks")


def _rank(pairs, jump=0.15):
    zones = sorted({z for pair in pairs for z in pair})
    starts, flows, score = Counter(a for a, _ in pairs), Counter(pairs), {z: 1 / len(zones) for z in zones}
    for _ in range(300):
        lost = sum(s for z, s in score.items() if not starts[z])
        following = {z: (jump + (1 - jump) * lost) / len(zones) for z in zones}
        for (a, b), n in flows.items():
            following[b] += (1 - jump) * score[a] * n / starts[a]
        score = following
    return score


def test_zone_flow_rank(spark, sf0001, silver):
    pairs = [(r[S.PICKUP_ZONE], r[S.DROPOFF_ZONE]) for r in silver if None not in (r[S.PICKUP_ZONE], r[S.DROPOFF_ZONE])]
    expected, ups, downs = _rank(pairs), Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    got = {r.zone_id: r for r in supply.zone_flow_rank(spark, sf0001).collect()}
    assert {z: (r.pickup_count, r.dropoff_count) for z, r in got.items()} == {z: (ups[z], downs[z]) for z in expected}
    assert all(abs(got[z].score - s) < 1e-6 for z, s in expected.items())
    assert math.isclose(sum(r.score for r in got.values()), 1)


def test_rank_of_a_circle_and_of_nothing(spark):
    """Two zones that only feed each other, beside one that nothing leaves, settle slowly."""
    pairs = [(1, 2), (1, 2), (2, 1), (2, 3)]
    frame = spark.createDataFrame([(None, None, a, b) for a, b in pairs + [(None, 1), (1, None)]], TRIP)
    got = {r.zone_id: r.score for r in supply.flow_rank(frame).collect()}
    assert got == pytest.approx(_rank(pairs), abs=1e-6)
    assert supply.flow_rank(spark.createDataFrame([], TRIP)).count() == 0


def _stands_near(value, values, p):
    """Whether ``value`` stands within a hundredth of the ranks of percentile ``p``, or next to it."""
    order = lambda x: (math.isnan(x), 0 if math.isnan(x) else x)
    ranked = sorted(map(order, values))
    place, slack = math.ceil(p * len(ranked)), max(1, len(ranked) // 100)
    return order(value) in ranked[max(0, place - 1 - slack):place + slack]


def test_sketch_rollup(spark, sf001):
    groups = defaultdict(list)
    for r in catalog.labelled_silver(spark, sf001).select(S.EVENT_DATE, "pu_borough", S.FARE_PER_MILE).collect():
        groups[f"{r[0]:%Y-%m}", r[1]].append(r[2])
    got = catalog.sketch_rollup(spark, sf001).collect()
    assert {(r.event_month, r.pu_borough): r.trip_count for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = groups[r.event_month, r.pu_borough]
        assert _stands_near(r.p50_fare_per_mile, values, 0.5) and _stands_near(r.p95_fare_per_mile, values, 0.95), r


def test_summaries_of_one_day_are_replaced_alone(spark, sf0001):
    """Made-up rates with NaN and infinity; the second day is rebuilt from other trips."""
    lookup, mart = catalog.lookup(spark, sf0001), Layout(scratch_path(spark, "mart"))
    nan, inf = math.nan, math.inf

    def store(rows):
        days = spark.createDataFrame([(dt.date(2024, 1, d), 1, x) for d, x in rows],
                                     f"{S.EVENT_DATE} date, {S.PICKUP_ZONE} int, {S.FARE_PER_MILE} double")
        gold.publish(gold.zone_rates(days, lookup), mart.gold_rates)
        return {r[0].day: tuple(r[1:]) for r in gold.rate_percentiles(gold.read_gold_rates(spark, mart), S.EVENT_DATE).collect()}

    first = store([(1, 1.0), (1, 2.0), (1, nan), (2, 5.0), (3, inf), (3, inf), (3, nan)])
    assert first[1][:2] == (3, 2.0) and math.isnan(first[1][2])
    assert first[2] == (1, 5.0, 5.0) and first[3][:2] == (3, inf) and math.isnan(first[3][2])
    second = store([(2, 7.0), (2, 8.0)])
    assert second[2] == (2, 7.0, 8.0) and repr(second[1]) == repr(first[1]) and repr(second[3]) == repr(first[3])


@pytest.mark.parametrize("share", [0.05, 0.3])
def test_reject_patterns(spark, sf0001, share):
    names = ["VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type", S.PICKUP_ZONE, S.INGEST_MONTH]
    rejected, every = Counter(), Counter()
    rows = with_reject_reason(tables.trip_records(spark, sf0001)).select("reject_reason", *names).collect()
    for reason, *values in rows:
        entries = [n if v is None else f"{n}={v}" for n, v in zip(names, values)]
        for size in range(1, 7):
            for fixed in combinations(entries, size):
                every[fixed] += 1
                rejected[fixed] += reason is not None
    total = sum(r[0] is not None for r in rows)
    expected = [(k, n, every[k]) for k, n in rejected.items() if n >= share * total]
    assert expected
    assert_same_rows(catalog.reject_patterns(spark, sf0001, share).collect(), expected, "patterns")


def test_no_rejects_no_patterns(spark, sf0001):
    kept = catalog.silver(spark, sf0001)
    assert catalog.audits.reject_patterns(kept, ["VendorID"]).count() == 0
