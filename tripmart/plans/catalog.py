"""Named queries over the delivered tables under one root folder.

Each function takes ``(spark, root)`` and returns a DataFrame; jobs that
publish tables write them into a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.

"Silver" below is the cleaning job applied to every delivery month of
``trip_records`` at once: each row is checked against its own delivery month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.parsing import parse_csv_line
from tripmart.functions.timefns import month_label
from tripmart.operators import audits, derive, dimensions, metrics, rules
from tripmart.operators.conform import conform, require_columns as require, with_lineage
from tripmart.operators.periods import Period, slice_period
from tripmart.plans import bronze as bronze_plan
from tripmart.plans import gold as gold_plan
from tripmart.plans import silver as silver_plan
from tripmart.plans.layout import Layout
from tripmart.sources import landing, tables
from tripmart.sources.storage import append_partitions, read_table, replace_partitions, scratch_path

# Delivery month used by month-scoped queries when none is given.
DEFAULT_MONTH = "2024-01"


def _mart(spark: SparkSession) -> Layout:
    return Layout(scratch_path(spark, "mart"))


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips of every delivery month, in the silver columns."""
    return silver_plan.clean(tables.trip_records(spark, root)).select(*S.SILVER_COLUMNS)


def lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup made ready to join: one row per int key."""
    return dimensions.zone_lookup(tables.taxi_zones(spark, root))


def labelled_silver(spark: SparkSession, root: str) -> DataFrame:
    return gold_plan.labelled_trips(silver(spark, root), lookup(spark, root))


# Row filters and derived columns over raw trips.

def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips that have both a pickup and a dropoff time."""
    return rules.apply_rules(tables.trip_records(spark, root), rules.cleaning_rules()[:2])


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with a positive distance and a non-negative fare (free trips stay)."""
    return rules.apply_rules(tables.trip_records(spark, root), rules.cleaning_rules()[2:4])


def derive_event_date(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips plus the calendar date of the pickup."""
    return derive.with_event_date(tables.trip_records(spark, root))


def filter_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips picked up in the month they were delivered in."""
    return rules.apply_rules(tables.trip_records(spark, root), [rules.in_period("wrong_month", S.PICKUP)])


def derive_duration(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips plus whole minutes from pickup to dropoff."""
    return derive.with_duration(tables.trip_records(spark, root))


def filter_positive_duration(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips lasting at least one whole minute."""
    return rules.apply_rules(tables.trip_records(spark, root), rules.cleaning_rules()[5:])


def derive_unit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips plus fare per mile, rounded per row to 3 places."""
    return derive.with_ratio(tables.trip_records(spark, root))


# Silver and its slices.

def silver_clean(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Clean ``month`` (default: every month) into a silver table; returns its rows."""
    mart = _mart(spark)
    raw = tables.trip_records(spark, root)
    cleaned = silver_plan.clean(raw, month).select(*S.SILVER_COLUMNS).hint("rebalance", S.EVENT_DATE)
    replace_partitions(cleaned, mart.silver, S.EVENT_DATE)
    return read_table(spark, mart.silver, S.SILVER_SCHEMA).select(*S.SILVER_COLUMNS)


def slice_day(spark: SparkSession, root: str, day: str = "2024-01-15") -> DataFrame:
    """Silver rows of one event_date."""
    return slice_period(silver(spark, root), day=day)


def slice_range(spark: SparkSession, root: str, start: str = "2024-02-10", end: str = "2024-02-20") -> DataFrame:
    """Silver rows with event_date in a closed range."""
    return slice_period(silver(spark, root), start=start, end=end)


def slice_month(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Silver rows whose event_date falls in one calendar month."""
    return slice_period(silver(spark, root), month=month)


def slice_precedence(spark: SparkSession, root: str, day: str | None = None, start: str | None = None,
                     end: str | None = None, month: str | None = None) -> DataFrame:
    """Silver rows of the period chosen by precedence: day, range, month, everything."""
    return slice_period(silver(spark, root), day=day, start=start, end=end, month=month)


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    """Silver projected on the nine columns the zone gold job needs."""
    return require(silver(spark, root), S.ZONE_GOLD_INPUTS)


# Daily measures.

def _daily(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return metrics.summarise(silver(spark, root), [S.EVENT_DATE], metrics.measures(names))


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips per event_date."""
    return _daily(spark, root, ["trip_count"])


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Fare, tip, tolls and total amount sums per event_date, to the cent."""
    return _daily(spark, root, ["total_fare_amount", "total_tip_amount", "total_tolls_amount", "total_amount"])


def agg_mean(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean distance, duration and fare per mile per event_date."""
    return _daily(spark, root, ["avg_trip_distance", "avg_trip_duration_minutes", "avg_fare_per_mile"])


def agg_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile fare per mile per event_date, observed values."""
    return _daily(spark, root, ["p50_fare_per_mile", "p95_fare_per_mile"])


def round_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily money totals and means rounded to their published places."""
    return _daily(spark, root, ["total_fare_amount", "total_tip_amount", "total_tolls_amount", "total_amount",
                                "avg_trip_distance", "avg_trip_duration_minutes", "avg_fare_per_mile"])


def group_by_day(spark: SparkSession, root: str) -> DataFrame:
    """All ten daily trip measures in one grouping, nothing written."""
    return gold_plan.daily_metrics(silver(spark, root))


def group_by_day_zone(spark: SparkSession, root: str) -> DataFrame:
    """All ten trip measures per day and pickup labels, nothing written."""
    return metrics.summarise(labelled_silver(spark, root), [S.EVENT_DATE, *S.PICKUP_LABELS])


def components_sum(spark: SparkSession, root: str) -> DataFrame:
    """Daily fare + tip + tolls beside total_amount."""
    daily = group_by_day(spark, root)
    return derive.with_components(daily).select(
        S.EVENT_DATE, "total_fare_amount", "total_tip_amount", "total_tolls_amount", "total_amount", "components_sum"
    )


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """One global row of duration and fare-per-mile extremes and percentiles."""
    return metrics.profile(silver(spark, root))


def gold_daily_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """All ten trip measures per day and pickup borough, computed from silver.

    Percentiles do not roll up from the zone table, so the borough grain reads
    silver itself; unmatched pickups fall under UNKNOWN.
    """
    return metrics.summarise(labelled_silver(spark, root), [S.EVENT_DATE, "pu_borough"])


def gold_monthly_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """All ten trip measures per calendar month of event_date and pickup labels, from silver.

    Means and percentiles do not roll up from daily rows, so the month grain
    reads silver itself, in one grouped pass with partial aggregation.
    """
    labelled = labelled_silver(spark, root).withColumn("event_month", month_label(S.EVENT_DATE))
    return metrics.summarise(labelled, ["event_month", *S.PICKUP_LABELS])


def latest_trips(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent silver trips; every shown column breaks ties, descending."""
    cols = [S.PICKUP, S.DROPOFF, S.DURATION, S.DISTANCE, S.FARE, S.FARE_PER_MILE, S.EVENT_DATE, S.INGEST_MONTH]
    order = [F.col(S.EVENT_DATE).desc()] + [F.col(c).desc() for c in cols if c != S.EVENT_DATE]
    return metrics.latest(silver(spark, root), order, 10, cols)


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The twenty latest per-zone gold rows, ties ordered by labels."""
    order = [F.col(S.EVENT_DATE).desc()] + [F.col(c).asc() for c in S.PICKUP_LABELS]
    return metrics.latest(group_by_day_zone(spark, root), order, 20)


def latest_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The twenty latest daily gold rows."""
    return metrics.latest(group_by_day(spark, root), [F.col(S.EVENT_DATE).desc()], 20)


# Gold jobs.

def gold_daily(spark: SparkSession, root: str, day: str | None = None, start: str | None = None,
               end: str | None = None, month: str | None = None) -> DataFrame:
    """Publish the daily gold table for a period (default: all days); returns it."""
    mart = _mart(spark)
    gold_plan.publish(gold_plan.daily_metrics(silver(spark, root), Period.choose(day, start, end, month)),
                      mart.gold_daily)
    return gold_plan.read_gold_daily(spark, mart)


def gold_daily_by_zone(spark: SparkSession, root: str, day: str | None = None, start: str | None = None,
                       end: str | None = None, month: str | None = None) -> DataFrame:
    """Publish the per-pickup-zone gold table for a period (default: all days); returns it."""
    mart = _mart(spark)
    period = Period.choose(day, start, end, month)
    gold_plan.publish(gold_plan.zone_metrics(silver(spark, root), lookup(spark, root), period), mart.gold_zone)
    return gold_plan.read_gold_zone(spark, mart)


def sketch_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Fare-per-mile percentiles per month and pickup borough, from stored daily summaries alone."""
    mart = _mart(spark)
    gold_plan.publish(gold_plan.zone_rates(silver(spark, root), lookup(spark, root)), mart.gold_rates)
    return gold_plan.rate_percentiles(gold_plan.read_gold_rates(spark, mart),
                                      month_label(S.EVENT_DATE).alias("event_month"), "pu_borough")


# Lookup preparation.

def dimension_project(spark: SparkSession, root: str) -> DataFrame:
    """Zone rows with an int key and pickup-prefixed labels."""
    return dimensions.prepare_dimension(tables.taxi_zones(spark, root))


def dimension_drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Projected zone rows whose key parsed."""
    return dimensions.drop_null_keys(dimension_project(spark, root))


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One zone row per key: the smallest labels."""
    return lookup(spark, root)


def join_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips with their pickup labels; unmatched ids get null labels."""
    return dimensions.enrich(silver(spark, root), lookup(spark, root))


def fill_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips with pickup labels, null labels replaced by UNKNOWN."""
    return labelled_silver(spark, root)


def zone_dimension_audit(spark: SparkSession, root: str) -> DataFrame:
    """Zone rows that cannot serve as a clean key, with the issue."""
    return dimensions.audit_keys(tables.taxi_zones(spark, root))


def zone_label_merges(spark: SparkSession, root: str) -> DataFrame:
    """Label triples shared by several zone ids."""
    return dimensions.label_merges(dimensions.fill_labels(lookup(spark, root)))


def unmatched_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Silver trips per pickup id that is null or not in the lookup."""
    return dimensions.unmatched_keys(silver(spark, root), lookup(spark, root))


# Quality reports.

def count_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking each cleaning check; null and NaN never count."""
    return rules.count_matches(tables.trip_records(spark, root), rules.lenient_checks(), "check")


def quality_gate(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Strict rule results for a silver month (default: all of silver)."""
    raw = tables.trip_records(spark, root)
    return rules.gate(silver_plan.clean(raw, month), rules.strict_checks())


def silver_rejects_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per delivery month: kept, or the first cleaning rule failed."""
    return audits.rejects_by_rule(tables.trip_records(spark, root))


def reject_patterns(spark: SparkSession, root: str, share: float = 0.05) -> DataFrame:
    """Combinations of trip attributes that hold at least ``share`` of the trips cleaning rejects."""
    attributes = ["VendorID", "RatecodeID", "store_and_fwd_flag", "payment_type", S.PICKUP_ZONE, S.INGEST_MONTH]
    return audits.reject_patterns(tables.trip_records(spark, root), attributes, share)


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected raw trip with its reason to a quarantine table; returns it."""
    mart = _mart(spark)
    rejected = audits.quarantine(tables.trip_records(spark, root))
    out = rejected.select(*S.RAW_COLUMNS, S.INGEST_MONTH, S.SOURCE_FILE, "reject_reason")
    append_partitions(out, mart.quarantine, S.INGEST_MONTH)
    return read_table(spark, mart.quarantine, out.schema).select(*out.columns)


def stray_month_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in one month but picked up in another, both trip tables."""
    cols = [S.PICKUP, S.INGEST_MONTH]
    both = tables.trip_records(spark, root).select(*cols).unionByName(
        tables.legacy_trip_records(spark, root).select(*cols)
    )
    return audits.stray_months(both)


def reconcile_gold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: silver rows, daily gold count and summed zone gold counts agree."""
    s = silver(spark, root)
    return audits.reconcile_counts(s, gold_plan.daily_metrics(s), gold_plan.zone_metrics(s, lookup(spark, root)))


def load_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every logged bronze load beside the row count of the file it names.

    A CSV file's rows are its lines without the header and the empty ones.
    """
    lines = tables.trip_csv_lines(spark, root).where(
        (F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") != ""))
    files = tables.trip_records(spark, root).select(S.SOURCE_FILE).unionByName(
        tables.legacy_trip_records(spark, root).select(S.SOURCE_FILE)).unionByName(lines.select(S.SOURCE_FILE))
    return audits.load_reconciliation(tables.bronze_loads(spark, root), files)


def silver_repeated_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery month, silver rows repeated exactly and their extra copies."""
    return audits.repeated_rows(silver(spark, root))


def bronze_duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Landing files appended to bronze more than once."""
    return audits.repeated_loads(tables.bronze_loads(spark, root))


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per delivery month and raw column."""
    return audits.null_profile(tables.trip_records(spark, root))


def csv_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """CSV data lines with a wrong field count or an unparsable value."""
    return audits.malformed_csv_lines(tables.trip_csv_lines(spark, root))


# Landing and bronze.

def scan_pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty landing data files that no load has appended yet."""
    return landing.pending_files(tables.landing_files(spark, root), tables.bronze_loads(spark, root))


def stamp_lineage(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                  system: str = S.SOURCE_SYSTEM) -> DataFrame:
    """One month's raw trips with delivery month, load time, file and system."""
    raw = tables.trip_records(spark, root).where(F.col(S.INGEST_MONTH) == month)
    at = bronze_plan.run_start()
    return with_lineage(raw, month, system, at).select(*S.BRONZE_COLUMNS)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Older-schema trips cast by name to the standard raw schema."""
    return conform(tables.legacy_trip_records(spark, root), S.RAW_SCHEMA, keep=[S.INGEST_MONTH, S.SOURCE_FILE])


def delivered_parquet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every Parquet delivery, both schemas, conformed, with their file."""
    keep = [S.SOURCE_FILE]
    return conform(tables.trip_records(spark, root), S.RAW_SCHEMA, keep).unionByName(
        conform(tables.legacy_trip_records(spark, root), S.RAW_SCHEMA, keep)
    )


def delivered_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every CSV delivery parsed by position: header and empty lines skipped."""
    lines = tables.trip_csv_lines(spark, root)
    body = lines.where((F.col("line_no") > 1) & (F.regexp_replace("line", "\r$", "") != ""))
    parsed = body.select(parse_csv_line("line", S.RAW_SCHEMA).alias("_r"), S.SOURCE_FILE)
    return parsed.select("_r.*", S.SOURCE_FILE)


def _ingest(spark: SparkSession, root: str, raw: DataFrame, month: str | None, fmt: str, system: str) -> DataFrame:
    mart = _mart(spark)
    return bronze_plan.ingest(spark, mart, raw, tables.landing_files(spark, root), tables.bronze_loads(spark, root),
                              month=month, file_format=fmt, system=system)


def bronze_ingest(spark: SparkSession, root: str, month: str | None = None,
                  system: str = S.SOURCE_SYSTEM) -> DataFrame:
    """Append pending Parquet files of ``month`` (default: every month) to bronze."""
    raw = conform(tables.trip_records(spark, root), S.RAW_SCHEMA, [S.SOURCE_FILE])
    return _ingest(spark, root, raw, month, "parquet", system)


def bronze_ingest_conformed(spark: SparkSession, root: str, month: str | None = None,
                            system: str = S.SOURCE_SYSTEM) -> DataFrame:
    """Append pending Parquet files of either schema, conformed by name."""
    return _ingest(spark, root, delivered_parquet_rows(spark, root), month, "parquet", system)


def bronze_ingest_csv(spark: SparkSession, root: str, month: str | None = None,
                      system: str = S.SOURCE_SYSTEM) -> DataFrame:
    """Append pending CSV files, fields bound by position, to bronze."""
    return _ingest(spark, root, delivered_csv_rows(spark, root), month, "csv", system)
