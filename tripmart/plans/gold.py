"""Gold: daily and per-pickup-zone trip measures over a chosen period.

The measure tables are computed from silver, never from each other: percentiles
do not roll up. Stored summaries of fare per mile do, so a third table holds these. Each is one partial-then-final aggregate, so the shuffle carries
one partial row per task and group, and a hot zone costs no more than a cold
one. The zone lookup is broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.numeric import sketched_percentiles, value_sketch
from tripmart.operators.conform import require_columns
from tripmart.operators.dimensions import BROADCAST_MAX_ROWS, enrich, fill_labels
from tripmart.operators.metrics import TRIP_MEASURES, summarise
from tripmart.operators.periods import Period
from tripmart.plans.layout import GOLD_DAILY_SCHEMA, GOLD_RATES_SCHEMA, GOLD_ZONE_SCHEMA, Layout
from tripmart.sources.storage import read_table, replace_partitions


def daily_metrics(silver: DataFrame, period: Period = Period()) -> DataFrame:
    """The ten trip measures per event_date with trips in ``period``."""
    return summarise(silver.where(period.predicate()), [S.EVENT_DATE], TRIP_MEASURES)


def labelled_trips(silver: DataFrame, lookup: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Silver rows with pickup labels; unmatched ids and null labels become UNKNOWN."""
    return fill_labels(enrich(silver, lookup, max_broadcast_rows=max_broadcast_rows))


def zone_metrics(silver: DataFrame, lookup: DataFrame, period: Period = Period(),
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The ten trip measures per event_date and pickup labels, in ``period``.

    Groups by labels, not ids, so ids sharing all labels share a row. Checks
    that silver has the nine input columns before anything runs.
    """
    needed = require_columns(silver, S.ZONE_GOLD_INPUTS).where(period.predicate())
    return summarise(labelled_trips(needed, lookup, max_broadcast_rows), [S.EVENT_DATE, *S.PICKUP_LABELS],
                     TRIP_MEASURES)


def zone_rates(silver: DataFrame, lookup: DataFrame, period: Period = Period()) -> DataFrame:
    """A summary of fare per mile, of limited size, per event_date and pickup labels.

    Percentiles of longer periods and larger areas come from these summaries
    (:func:`rate_percentiles`), so they need not read the trips again.
    """
    trips = labelled_trips(silver.where(period.predicate()), lookup)
    return trips.groupBy(S.EVENT_DATE, *S.PICKUP_LABELS).agg(
        F.count("*").alias("trip_count"), F.count_if(F.isnan(S.FARE_PER_MILE)).alias("nan_count"),
        F.count_if(F.col(S.FARE_PER_MILE) == float("inf")).alias("inf_count"),
        value_sketch(S.FARE_PER_MILE).alias("rates"))


def rate_percentiles(rates: DataFrame, *keys: Column | str) -> DataFrame:
    """Trips and fare-per-mile percentiles per ``keys``, from the summaries of :func:`zone_rates`."""
    found = rates.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"),
                                     sketched_percentiles("rates", "nan_count", "inf_count", [0.5, 0.95]).alias("_p"))
    return found.withColumns({"p50_fare_per_mile": F.col("_p")[0], "p95_fare_per_mile": F.col("_p")[1]}).drop("_p")


def publish(gold: DataFrame, table: str) -> None:
    """Replace the gold days present in ``gold``; days without rows keep their files.

    Gold holds one row per day (and zone), so gathering each day into one task
    before the write costs a tiny shuffle and leaves one file per day folder.
    The partition count is explicit so adaptive execution does not merge all
    days into one task that would then write every folder in turn.
    """
    tasks = int(gold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replace_partitions(gold.repartition(tasks, S.EVENT_DATE), table, S.EVENT_DATE)


def read_gold_daily(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.gold_daily, GOLD_DAILY_SCHEMA).select(*GOLD_DAILY_SCHEMA.fieldNames())


def read_gold_zone(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.gold_zone, GOLD_ZONE_SCHEMA).select(*GOLD_ZONE_SCHEMA.fieldNames())


def read_gold_rates(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.gold_rates, GOLD_RATES_SCHEMA).select(*GOLD_RATES_SCHEMA.fieldNames())


def run_gold(spark: SparkSession, layout: Layout, silver: DataFrame, lookup: DataFrame,
             period: Period = Period()) -> None:
    """Rebuild both gold tables for the days of ``period`` that have trips."""
    publish(daily_metrics(silver, period), layout.gold_daily)
    publish(zone_metrics(silver, lookup, period), layout.gold_zone)
