"""Derived trip columns: pickup date, whole-minute duration and unit rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.numeric import ratio
from tripmart.functions.timefns import event_date, minutes_between


def with_event_date(df: DataFrame, ts: str = S.PICKUP, name: str = S.EVENT_DATE) -> DataFrame:
    """Add the calendar date of ``ts``; a trip ending after midnight keeps its pickup date."""
    return df.withColumn(name, event_date(ts))


def with_duration(df: DataFrame, start: str = S.PICKUP, end: str = S.DROPOFF,
                  name: str = S.DURATION) -> DataFrame:
    """Add whole minutes from ``start`` to ``end``, truncated toward zero."""
    return df.withColumn(name, minutes_between(start, end))


def with_ratio(df: DataFrame, num: str = S.FARE, den: str = S.DISTANCE, places: int = 3,
               name: str = S.FARE_PER_MILE) -> DataFrame:
    """Add ``num / den`` rounded per row; null for a zero or null denominator."""
    return df.withColumn(name, ratio(num, den, places))


def with_trip_measures(df: DataFrame) -> DataFrame:
    """Add event_date, trip_duration_minutes and fare_per_mile in one projection."""
    return df.withColumns(
        {
            S.EVENT_DATE: event_date(S.PICKUP),
            S.DURATION: minutes_between(S.PICKUP, S.DROPOFF),
            S.FARE_PER_MILE: ratio(S.FARE, S.DISTANCE, 3),
        }
    )


def with_components(gold: DataFrame, parts: tuple[str, ...] = ("total_fare_amount", "total_tip_amount",
                                                             "total_tolls_amount"),
                    name: str = "components_sum", places: int = 2) -> DataFrame:
    """Add the sum of the rounded component totals, nulls taken as 0.

    Surcharges and fees make it differ from ``total_amount``; showing both side
    by side makes that visible.
    """
    exact = F.lit(0)
    approx = F.lit(0.0)
    for p in parts:
        exact = exact + F.coalesce(F.col(p).try_cast("decimal(28,6)"), F.lit(0))
        approx = approx + F.coalesce(F.col(p), F.lit(0.0))
    finite = ~(F.isnan(approx) | (F.abs(approx) == F.lit(float("inf"))))
    return gold.withColumn(name, F.when(finite, F.round(exact, places).cast("double")).otherwise(approx))
