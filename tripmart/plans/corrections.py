"""Corrections after the monthly run: files published again, and trips that arrived in a later month.

Days to rebuild are logged before anything changes and closed after both gold tables are
written. A run that stopped is finished by the next one, and a day whose trips did not change is
never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.timefns import month_label
from tripmart.operators.derive import with_trip_measures
from tripmart.operators.dimensions import checked_broadcast
from tripmart.operators.rules import apply_rules, cleaning_rules
from tripmart.plans.bronze import (
    BROADCAST_MAX_FILES,
    load_files,
    month_labels,
    repair_reloads,
    run_start,
    stamp_pending,
    undo_unfinished,
)
from tripmart.plans.gold import daily_metrics, publish, read_gold_daily, zone_metrics
from tripmart.plans.layout import (
    GOLD_DAILY_SCHEMA,
    GOLD_ZONE_SCHEMA,
    LOADS_SCHEMA,
    OPEN_DAYS_SCHEMA,
    SILVER_TABLE_SCHEMA,
    Layout,
)
from tripmart.plans.silver import clean, read_silver
from tripmart.sources.landing import pending_files
from tripmart.sources.storage import empty_partition, is_streamed, read_table, replace_partitions

#: What makes a stored trip the same after its file was loaded again.
_CONTENT = [c for c in S.BRONZE_COLUMNS if c != S.INGESTED_AT]


def _is_late() -> Column:
    return month_label(S.PICKUP) < F.col(S.INGEST_MONTH)


def changed_files(listing: DataFrame, loads: DataFrame) -> DataFrame:
    """Data files of ``listing`` that were modified after their latest load in ``loads``."""
    latest = loads.groupBy(F.col("source_file").alias("file_path")).agg(F.max("loaded_at").alias("loaded_at"))
    newer = listing.join(latest, "file_path").where(F.col("modified_at").cast("timestamp") > F.col("loaded_at").cast("timestamp"))
    return pending_files(newer, loads.select("source_file").limit(0))


def differing_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """The days whose trips are not the same in both tables, counting repeated rows."""
    def summary(trips: DataFrame, name: str) -> DataFrame:
        content = F.xxhash64(*_CONTENT).cast("decimal(20, 0)")
        return trips.groupBy(S.EVENT_DATE).agg(F.struct(F.count("*"), F.sum(content)).alias(name))

    both = summary(old, "old").join(summary(new, "new"), S.EVENT_DATE, "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(S.EVENT_DATE)


def late_trips(bronze: DataFrame, months: Iterable[str]) -> DataFrame:
    """Valid trips of ``bronze`` picked up in one of the delivered ``months``, before the month they arrived in."""
    rules = [r for r in cleaning_rules() if r.name != "wrong_month"]
    late = bronze.where(_is_late() & month_label(S.PICKUP).isin(*months))
    return with_trip_measures(apply_rules(late, rules))


def _bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.bronze, S.BRONZE_SCHEMA)


def _open_days(spark: SparkSession, layout: Layout, days: DataFrame, at: dt.datetime, with_late: Column) -> None:
    """Log days that have to be rebuilt, and whether late trips belong to them."""
    days.select(S.EVENT_DATE, with_late.alias("with_late"), F.lit(at).cast("timestamp").alias("opened_at"),
                F.lit(False).alias("done")).coalesce(1).write.mode("append").parquet(layout.open_days)


def rebuild_open_days(spark: SparkSession, layout: Layout, lookup: DataFrame) -> None:
    """Rebuild the logged days in silver and both gold tables from bronze; days left without trips become empty."""
    log = read_table(spark, layout.open_days, OPEN_DAYS_SCHEMA, may_be_missing=True)
    key = [S.EVENT_DATE, "opened_at"]
    # One row per calendar day at most.
    left = log.where(~F.col("done")).join(log.where("done"), key, "left_anti").select(*key, "with_late").distinct().collect()
    if not left:
        return
    if is_streamed(spark, layout.silver):
        raise ValueError(f"{layout.silver} is written by a stream; correct days in a table of their own")
    days = sorted({r[S.EVENT_DATE] for r in left})
    late_days = sorted({r[S.EVENT_DATE] for r in left if r["with_late"]})
    bronze, chosen = _bronze(spark, layout), F.col(S.EVENT_DATE).isin(days)
    trips = clean(bronze.where(F.col(S.INGEST_MONTH).isin(sorted({f"{d:%Y-%m}" for d in days}))))
    if late_days:
        later = bronze.where(F.col(S.INGEST_MONTH) > f"{late_days[0]:%Y-%m}")
        trips = trips.unionByName(late_trips(later, month_labels(bronze)).where(F.col(S.EVENT_DATE).isin(late_days)))
    trips = trips.where(chosen).select(*SILVER_TABLE_SCHEMA.fieldNames())
    replace_partitions(trips.hint("rebalance", S.EVENT_DATE), layout.silver, S.EVENT_DATE)

    filled = {r[0] for r in trips.select(S.EVENT_DATE).distinct().collect()}
    for day in (d for d in days if d not in filled):
        empty_partition(spark, layout.silver, S.EVENT_DATE, str(day), SILVER_TABLE_SCHEMA)
        empty_partition(spark, layout.gold_daily, S.EVENT_DATE, str(day), GOLD_DAILY_SCHEMA)
        empty_partition(spark, layout.gold_zone, S.EVENT_DATE, str(day), GOLD_ZONE_SCHEMA)
    silver = read_silver(spark, layout).where(chosen)
    publish(daily_metrics(silver), layout.gold_daily)
    publish(zone_metrics(silver, lookup), layout.gold_zone)
    closed = spark.createDataFrame([(*r, True) for r in left], "event_date date, opened_at timestamp, with_late boolean, done boolean")
    closed.select(*OPEN_DAYS_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(layout.open_days)


def reload_corrected_files(spark: SparkSession, layout: Layout, raw: DataFrame, listing: DataFrame, lookup: DataFrame,
                           at: dt.datetime | None = None) -> DataFrame:
    """Replace the trips of files published again after their load; returns the whole daily gold table.

    ``listing`` names every landing file with ``modified_at``, and ``raw`` holds the rows that the files
    have now. The new version is loaded beside the old one, which then goes, so a stopped run
    loses nothing. Only days whose valid trips differ between the versions are rebuilt. Their
    late trips stay if silver had any. A second run finds nothing newer and changes nothing.
    """
    undo_unfinished(spark, layout)
    at = at or run_start()
    files = changed_files(listing, read_table(spark, layout.loads, LOADS_SCHEMA, may_be_missing=True))
    if not files.isEmpty():
        paths = checked_broadcast(files.select(F.col("file_path").alias(S.LINEAGE_FILE)), BROADCAST_MAX_FILES)
        old = _bronze(spark, layout).where(F.col(S.INGEST_MONTH).isin(month_labels(files))).join(paths, S.LINEAGE_FILE, "left_semi")
        new = stamp_pending(raw, files, at=at)
        days = differing_days(_valid(spark, layout, old), _valid(spark, layout, new))
        late = read_silver(spark, layout).where(_is_late()).select(S.EVENT_DATE, F.lit(True).alias("late")).distinct()
        _open_days(spark, layout, days.join(late, S.EVENT_DATE, "left"), at, F.coalesce("late", F.lit(False)))
        load_files(spark, layout, raw, files, at=at)
    repair_reloads(spark, layout)
    rebuild_open_days(spark, layout, lookup)
    return read_gold_daily(spark, layout)


def _valid(spark: SparkSession, layout: Layout, rows: DataFrame) -> DataFrame:
    """Trips of ``rows`` that belong to their own month or, late, to an earlier delivered one."""
    return clean(rows).unionByName(late_trips(rows, month_labels(_bronze(spark, layout))))


def restate_late_trips(spark: SparkSession, layout: Layout, lookup: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add trips that arrived in a later month's files to their days; returns those days' gold with ``late_trip_count``.

    Late trips keep the ``ingest_month`` that they arrived in, which tells them from the day's other
    trips in silver. Days whose late trips are already stored stay as they are, so a second run
    adds nothing. Trips of months never delivered stay out. Rebuilding a month's silver drops
    its late trips; run this again afterwards.
    """
    bronze = _bronze(spark, layout)
    days = differing_days(read_silver(spark, layout).where(_is_late()), late_trips(bronze, month_labels(bronze)))
    _open_days(spark, layout, days, at or run_start(), F.lit(True))
    rebuild_open_days(spark, layout, lookup)
    counts = read_silver(spark, layout).where(_is_late()).groupBy(S.EVENT_DATE).agg(F.count("*").alias("late_trip_count"))
    measures = [c for c in GOLD_DAILY_SCHEMA.fieldNames() if c != S.EVENT_DATE]
    return read_gold_daily(spark, layout).join(counts, S.EVENT_DATE).select(S.EVENT_DATE, "late_trip_count", *measures)
