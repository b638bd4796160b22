"""Monthly refresh and full backfill: bronze, silver, quality gate, both gold tables.

A refresh touches only its own month: bronze appends that month's pending
files, silver and gold replace only that month's days. Every step is
idempotent, so a stopped run resumes by running again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.operators.periods import Period
from tripmart.operators.rules import gate, strict_checks
from tripmart.plans.bronze import ingest, run_start
from tripmart.plans.gold import read_gold_daily, read_gold_zone, run_gold
from tripmart.plans.layout import QUALITY_SCHEMA, Layout
from tripmart.plans.silver import read_silver, run_silver
from tripmart.sources.landing import DATA_FILE, MONTH_IN_PATH, file_name
from tripmart.sources.storage import read_table, replace_partitions


class QualityGateFailed(RuntimeError):
    """Raised when a month's silver breaks a strict rule and the gate must pass."""


def record_gate(spark: SparkSession, layout: Layout, silver_month: DataFrame, month: str) -> DataFrame:
    """Store the strict quality results of one month's silver and return them."""
    results = gate(silver_month, strict_checks()).withColumn(S.INGEST_MONTH, F.lit(month))
    replace_partitions(results, layout.quality, S.INGEST_MONTH)
    return read_table(spark, layout.quality, QUALITY_SCHEMA).where(F.col(S.INGEST_MONTH) == month)


def refresh_month(spark: SparkSession, layout: Layout, month: str, raw: DataFrame, listing: DataFrame,
                  lookup: DataFrame, log: DataFrame | None = None, system: str = S.SOURCE_SYSTEM,
                  at: dt.datetime | None = None, require_gate: bool = False,
                  rebalance_silver: bool = True) -> DataFrame:
    """Take month ``month`` from landing to gold; returns its per-zone gold rows.

    ``raw`` holds the delivered rows of the landing files with their file in
    ``source_file``, and only the month's own are read if it also has
    ``ingest_month``; only Parquet deliveries are loaded. With ``require_gate``
    a failed quality rule stops the run before gold is rebuilt; with
    ``rebalance_silver`` silver is written in files of the advisory size.
    """
    if S.INGEST_MONTH in raw.columns:
        raw = raw.where(F.col(S.INGEST_MONTH) == month)
    ingest(spark, layout, raw, listing, log, month=month, file_format="parquet", system=system, at=at or run_start())
    silver_month = run_silver(spark, layout, month, rebalance=rebalance_silver)
    results = record_gate(spark, layout, silver_month, month)
    if require_gate:
        failed = [r["rule"] for r in results.where(~F.col("passed")).select("rule").collect()]
        if failed:
            raise QualityGateFailed(f"{month}: {', '.join(sorted(failed))}")
    period = Period(month=month)
    run_gold(spark, layout, read_silver(spark, layout), lookup, period)
    return read_gold_zone(spark, layout).where(period.predicate())


def landed_months(listing: DataFrame) -> list[str]:
    """Month folders holding at least one data file, oldest first (a handful of labels)."""
    months = (
        listing.where(file_name("file_path").rlike(DATA_FILE))
        .select(F.regexp_extract("file_path", MONTH_IN_PATH, 1).alias("m"))
        .where(F.col("m") != "")
        .distinct()
        .collect()
    )
    return sorted(r["m"] for r in months)


def backfill(spark: SparkSession, layout: Layout, raw: DataFrame | Callable[[str], DataFrame], listing: DataFrame, lookup: DataFrame,
             log: DataFrame | None = None, system: str = S.SOURCE_SYSTEM) -> DataFrame:
    """Refresh every landed month in month order; returns the full daily gold table.

    ``raw`` gives a month's delivered rows, or holds those of all months.

    Restarting after a stop reloads nothing: each month's pending files exclude
    what earlier runs recorded.
    """
    for month in landed_months(listing):
        refresh_month(spark, layout, month, raw(month) if callable(raw) else raw, listing, lookup, log, system)
    return read_gold_daily(spark, layout)
