"""Command line: run one step of the monthly trip mart on the current Spark session.

    python -m tripmart refresh --landing s3a://b/landing --mart s3a://b/mart --zones s3a://b/zones.csv --month 2024-03
    spark-submit tripmart/__main__.py gold-daily --mart s3a://b/mart --month 2024-03

Steps: bronze, silver, gold-daily, gold-zone, refresh, backfill. Each maps its
options onto the library function of the same step.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart import schema as S
from tripmart.operators.dimensions import zone_lookup
from tripmart.operators.periods import Period
from tripmart.plans import bronze, gold, refresh, silver
from tripmart.plans.layout import Layout
from tripmart.sources import landing


def _period_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--day")
    p.add_argument("--start")
    p.add_argument("--end")
    p.add_argument("--month")


def _parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="tripmart", description=__doc__.split("\n")[0])
    steps = top.add_subparsers(dest="step", required=True)
    b = steps.add_parser("bronze", help="append a month's pending landing files to bronze")
    b.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    s = steps.add_parser("silver", help="rebuild silver's days from one bronze month")
    s.add_argument("--no-rebalance", action="store_true", help="skip the shuffle that gives files of an even size")
    g = steps.add_parser("gold-daily", help="publish daily measures for a period")
    _period_args(g)
    z = steps.add_parser("gold-zone", help="publish per-zone daily measures for a period")
    _period_args(z)
    r = steps.add_parser("refresh", help="take one landed month through every layer")
    r.add_argument("--require-gate", action="store_true")
    k = steps.add_parser("backfill", help="refresh every landed month, oldest first")
    for p in (b, s, r):
        p.add_argument("--month", required=True)
    for p in (b, r, k):
        p.add_argument("--landing", required=True, help="root holding ingest_month=YYYY-MM folders")
        p.add_argument("--uri", help="root the load log records landing files under, if it differs")
        p.add_argument("--system", default=S.SOURCE_SYSTEM)
    for p in (z, r, k):
        p.add_argument("--zones", required=True, help="zone lookup CSV with a header")
    for p in (b, s, g, z, r, k):
        p.add_argument("--mart", required=True, help="root of the bronze, silver and gold tables")
    return top


def _raw(spark: SparkSession, root: str, month: str, uri: str | None) -> DataFrame:
    """Conformed rows of the Parquet deliveries of ``month``, each with its file."""
    found = landing.read_landing_conformed(spark, root, month, uri=uri)
    if found is None:
        return spark.createDataFrame([], T.StructType(S.RAW_SCHEMA.fields + [T.StructField(S.SOURCE_FILE, T.StringType())]))
    return found


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    a = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tripmart-{a.step}").getOrCreate()
    mart = Layout(a.mart)
    if a.step == "silver":
        silver.run_silver(spark, mart, a.month, rebalance=not a.no_rebalance)
        return
    if a.step in ("gold-daily", "gold-zone"):
        period = Period.choose(a.day, a.start, a.end, a.month)
        table = silver.read_silver(spark, mart)
        if a.step == "gold-daily":
            gold.publish(gold.daily_metrics(table, period), mart.gold_daily)
        else:
            lookup = zone_lookup(landing.read_lookup_csv(spark, a.zones))
            gold.publish(gold.zone_metrics(table, lookup, period), mart.gold_zone)
        return
    listing = landing.list_files(spark, a.landing, uri=a.uri)
    if a.step == "bronze":
        if a.format == "parquet":
            raw = _raw(spark, a.landing, a.month, a.uri)
        else:
            raw = landing.read_landing_csv(spark, a.landing, a.month, uri=a.uri)
        bronze.ingest(spark, mart, raw, listing, month=a.month, file_format=a.format, system=a.system)
        return
    lookup = zone_lookup(landing.read_lookup_csv(spark, a.zones))
    if a.step == "refresh":
        raw = _raw(spark, a.landing, a.month, a.uri)
        refresh.refresh_month(spark, mart, a.month, raw, listing, lookup, system=a.system, require_gate=a.require_gate)
    else:
        refresh.backfill(spark, mart, lambda month: _raw(spark, a.landing, month, a.uri), listing, lookup, system=a.system)


if __name__ == "__main__":
    main()
