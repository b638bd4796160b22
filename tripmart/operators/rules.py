"""Declarative row rules, used both to filter trips and to count what they reject.

A ``Rule`` names a predicate that holds for rows to keep. A null predicate
counts as a failure, so ``trip_distance > 0`` rejects a null distance while NaN,
which Spark orders above every number, passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.timefns import minutes_between, month_bounds, month_label


@dataclass(frozen=True)
class Rule:
    """A named keep-predicate; rows where it is false or null fail the rule."""

    name: str
    keep: Column

    @property
    def passes(self) -> Column:
        return F.coalesce(self.keep, F.lit(False))


def not_null(name: str, col: str) -> Rule:
    return Rule(name, F.col(col).isNotNull())


def lower_bound(name: str, col: str, value: float, strict: bool) -> Rule:
    """``col > value`` (strict) or ``col >= value``; null fails, NaN passes."""
    c = F.col(col)
    return Rule(name, c > value if strict else c >= value)


def in_period(name: str, ts: str, month_col: str = S.INGEST_MONTH, month: str | None = None) -> Rule:
    """The timestamp falls in the row's delivery month.

    With a fixed ``month`` the rule is a timestamp range, which Parquet scans can
    use to skip row groups; otherwise it compares ``YYYY-MM`` with ``month_col``.
    """
    if month is None:
        return Rule(name, month_label(ts) == F.col(month_col))
    first, nxt = month_bounds(month)
    c = F.col(ts)
    return Rule(name, (c >= F.lit(first).cast("timestamp_ntz")) & (c < F.lit(nxt).cast("timestamp_ntz")))


def cleaning_rules(month: str | None = None) -> list[Rule]:
    """Silver validity rules in the order a rejected row is attributed to them."""
    return [
        not_null("no_pickup", S.PICKUP),
        not_null("no_dropoff", S.DROPOFF),
        lower_bound("bad_distance", S.DISTANCE, 0, strict=True),
        lower_bound("bad_fare", S.FARE, 0, strict=False),
        in_period("wrong_month", S.PICKUP, month=month),
        Rule("short_duration", minutes_between(S.PICKUP, S.DROPOFF) > 0),
    ]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule, as one filter Catalyst can push and merge.

    A filter drops rows whose predicate is null, so the bare predicates are used:
    plain comparisons reach the Parquet scan as pushed filters.
    """
    cond = None
    for r in rules:
        cond = r.keep if cond is None else cond & r.keep
    return df if cond is None else df.where(cond)


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, or null when it passes all of them."""
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        out = F.when(~r.passes, F.lit(r.name)).otherwise(out)
    return out


def count_matches(df: DataFrame, checks: Sequence[tuple[str, Column]], name_col: str,
                  count_col: str = "violations") -> DataFrame:
    """One row per named check with the number of rows matching it.

    All checks share one scan and one global aggregate; a row can match several.
    """
    agg = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in checks])
    return agg.unpivot([], [n for n, _ in checks], name_col, count_col)


def lenient_checks() -> list[tuple[str, Column]]:
    """Violation checks where a null or NaN value never counts in a comparison."""
    duration = minutes_between(S.PICKUP, S.DROPOFF)
    return [
        ("null_pickup", F.col(S.PICKUP).isNull()),
        ("null_dropoff", F.col(S.DROPOFF).isNull()),
        ("nonpositive_distance", ~F.isnan(S.DISTANCE) & (F.col(S.DISTANCE) <= 0)),
        ("negative_fare", ~F.isnan(S.FARE) & (F.col(S.FARE) < 0)),
        ("nonpositive_duration", duration <= 0),
    ]


def strict_checks(duration_col: str = S.DURATION) -> list[tuple[str, Column]]:
    """Violation checks where null and NaN values count as violations."""
    dist, fare, dur = F.col(S.DISTANCE), F.col(S.FARE), F.col(duration_col)
    return [
        ("null_pickup", F.col(S.PICKUP).isNull()),
        ("null_dropoff", F.col(S.DROPOFF).isNull()),
        ("nonpositive_distance", dist.isNull() | F.isnan(dist) | (dist <= 0)),
        ("negative_fare", fare.isNull() | F.isnan(fare) | (fare < 0)),
        ("nonpositive_duration", dur.isNull() | (dur <= 0)),
    ]


def gate(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """``(rule, violations, passed)`` for each check; passed when nothing violates."""
    counts = count_matches(df, checks, "rule")
    return counts.withColumn("passed", F.col("violations") == 0)
