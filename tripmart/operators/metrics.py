"""Grouped trip measures, global profiles and latest-row reports.

A :class:`Measure` says what to publish; :func:`summarise` turns a list of them
into one ``groupBy().agg()`` so Spark computes every measure in a single pass
with map-side partial aggregation. Percentiles of the same column share one
sketch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.numeric import DEFAULT_ACCURACY, exact_mean, exact_sum, percentiles


@dataclass(frozen=True)
class Measure:
    """One published column: ``kind`` is count, sum, mean or quantile."""

    name: str
    kind: str
    col: str | None = None
    places: int | None = None
    prob: float | None = None
    accuracy: int = DEFAULT_ACCURACY


# The ten trip measures of both gold tables, in published order.
TRIP_MEASURES: tuple[Measure, ...] = (
    Measure("trip_count", "count"),
    Measure("total_fare_amount", "sum", S.FARE, 2),
    Measure("total_tip_amount", "sum", S.TIP, 2),
    Measure("total_tolls_amount", "sum", S.TOLLS, 2),
    Measure("total_amount", "sum", S.TOTAL, 2),
    Measure("avg_trip_distance", "mean", S.DISTANCE, 3),
    Measure("avg_trip_duration_minutes", "mean", S.DURATION, 2),
    Measure("avg_fare_per_mile", "mean", S.FARE_PER_MILE, 3),
    Measure("p50_fare_per_mile", "quantile", S.FARE_PER_MILE, 3, 0.5),
    Measure("p95_fare_per_mile", "quantile", S.FARE_PER_MILE, 3, 0.95),
)


def measures(names: Sequence[str]) -> tuple[Measure, ...]:
    """The trip measures with the given names, in the given order."""
    by_name = {m.name: m for m in TRIP_MEASURES}
    return tuple(by_name[n] for n in names)


def _sketch_name(col: str, accuracy: int) -> str:
    return f"_q_{col}_{accuracy}"


def summarise(df: DataFrame, keys: Sequence[str], ms: Sequence[Measure] = TRIP_MEASURES) -> DataFrame:
    """One row per key group with each measure, columns in ``keys + ms`` order.

    Groups without rows produce no output row. An empty ``keys`` gives one
    global row.
    """
    aggs: list[Column] = []
    probs: dict[tuple[str, int], list[float]] = {}
    for m in ms:
        if m.kind == "count":
            aggs.append(F.count(F.lit(1)).alias(m.name))
        elif m.kind == "sum":
            aggs.append(exact_sum(m.col, m.places).alias(m.name))
        elif m.kind == "mean":
            aggs.append(exact_mean(m.col, m.places).alias(m.name))
        elif m.kind == "quantile":
            probs.setdefault((m.col, m.accuracy), [])
            if m.prob not in probs[(m.col, m.accuracy)]:
                probs[(m.col, m.accuracy)].append(m.prob)
        else:
            raise ValueError(f"unknown measure kind {m.kind!r}")
    for (col, acc), ps in probs.items():
        aggs.append(percentiles(col, ps, acc).alias(_sketch_name(col, acc)))
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    out: list[Column] = [F.col(k) for k in keys]
    for m in ms:
        if m.kind == "quantile":
            idx = probs[(m.col, m.accuracy)].index(m.prob)
            value = F.col(_sketch_name(m.col, m.accuracy))[idx]
            out.append((F.round(value, m.places) if m.places is not None else value).alias(m.name))
        else:
            out.append(F.col(m.name))
    return grouped.select(*out)


def profile(df: DataFrame, duration: str = S.DURATION, rate: str = S.FARE_PER_MILE,
            accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One global row: exact min and max duration, approximate duration and rate percentiles."""
    d = percentiles(duration, [0.5, 0.99], accuracy, nan_high=False)
    r = percentiles(rate, [0.5, 0.99], accuracy)
    agg = df.agg(
        F.min(duration).alias("min_duration"),
        d.alias("_d"),
        F.max(duration).alias("max_duration"),
        r.alias("_r"),
    )
    return agg.select(
        "min_duration",
        F.col("_d")[0].alias("p50_duration"),
        F.col("_d")[1].alias("p99_duration"),
        "max_duration",
        F.col("_r")[0].alias("p50_fare_per_mile"),
        F.col("_r")[1].alias("p99_fare_per_mile"),
    )


def latest(df: DataFrame, order: Sequence[Column], n: int, cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a per-task top-n and a merge.

    ``order`` should break every tie, so the report is the same on every run.
    """
    out = df.orderBy(*order).limit(n)
    return out.select(*cols) if cols else out
