"""Exact sums and means agree with decimal arithmetic on generated groups."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import plan_text
from tripmart.functions.numeric import exact_mean, exact_sum

# Values with at most three decimals, as money and rates carry, positive and negative.
VALUES = st.one_of(st.none(), st.integers(min_value=-10**9, max_value=10**9).map(lambda i: i / 1000))
GROUPS = st.lists(st.tuples(st.integers(min_value=0, max_value=4), VALUES), min_size=1, max_size=60)


def _round(d: Decimal, places: int) -> float:
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=GROUPS)
def test_exact_aggregates_match_decimal_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "k int, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("x", 2).alias("s"), exact_mean("x", 3).alias("m")).collect()}
    with localcontext() as ctx:
        ctx.prec = 60
        for k in {k for k, _ in rows}:
            vals = [Decimal(repr(v)) for kk, v in rows if kk == k and v is not None]
            if not vals:
                assert got[k] == (None, None)
                continue
            total = sum(vals, Decimal(0))
            assert got[k][0] == _round(total, 2)
            assert got[k][1] == _round(total / len(vals), 3)


def test_exact_aggregates_make_no_decimal_per_row(spark):
    df = spark.createDataFrame([(1, 0.1234565), (1, -0.1234565), (1, 0.0000004), (2, -2.675)], "k int, x double")
    found = df.groupBy("k").agg(exact_sum("x", 6).alias("s"), exact_mean("x", 2).alias("m"))
    assert {r.k: (r.s, r.m) for r in found.collect()} == {1: (0.000001, 0.0), 2: (-2.675, -2.68)}
    partial = [line for line in plan_text(found).splitlines() if "partial_sum(" in line]
    assert partial and not any("round(" in line for line in partial)


def test_exact_aggregates_keep_few_sums_and_special_values(spark):
    inf = float("inf")
    groups = {1: [inf, 3.0], 2: [inf], 3: [-inf, 1e12], 4: [1e9, 0.25, None], 5: [1e300, 1.0], 6: [inf, -inf], 7: [float("nan"), inf, 1e9]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, x double")
    found = df.groupBy("k").agg(exact_sum("x", 2).alias("s"), exact_mean("x", 3).alias("m"))
    got = {r.k: (r.s, r.m) for r in found.collect()}
    assert all(v != v for k in (6, 7) for v in got.pop(k))
    assert got == {1: (inf, inf), 2: (inf, inf), 3: (-inf, -inf), 4: (1000000000.25, 500000000.125), 5: (1e300, 5e299)}
    partial = [line for line in plan_text(found).splitlines() if "partial_sum(" in line]
    assert partial and all(line.count("partial_sum(") <= 3 for line in partial)
