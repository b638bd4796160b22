"""Data-quality reports over raw and published trips.

Each report is one aggregate over a scan, so it costs a pass over its input and
a shuffle of small partial counts, whatever the skew of the grouping key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.parsing import csv_field_count, parse_csv_line, split_csv_fields
from tripmart.functions.timefns import month_label
from tripmart.operators.rules import Rule, cleaning_rules, first_failure

KEPT = "kept"


def with_reject_reason(df: DataFrame, rules: Sequence[Rule] | None = None, name: str = "reject_reason") -> DataFrame:
    """Add the first cleaning rule each row fails; null for rows cleaning keeps."""
    return df.withColumn(name, first_failure(rules if rules is not None else cleaning_rules()))


def quarantine(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows cleaning rejects, all columns, plus the first rule each one failed."""
    return with_reject_reason(df, rules).where(F.col("reject_reason").isNotNull())


def rejects_by_rule(df: DataFrame, by: str = S.INGEST_MONTH, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Row counts per ``by`` value and outcome: ``kept`` or the first failed rule."""
    reason = F.coalesce(first_failure(rules if rules is not None else cleaning_rules()), F.lit(KEPT))
    return df.groupBy(F.col(by), reason.alias("reason")).agg(F.count(F.lit(1)).alias("row_count"))


def reject_patterns(df: DataFrame, attributes: Sequence[str], share: float = 0.05,
                    rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every combination of attribute values that at least ``share`` of all rejected rows have.

    A combination cannot be frequent unless each of its values is. So a first pass finds the
    frequent values, of which each attribute has ``1 / share`` at most. The second pass counts rows
    by these values alone and adds the counts up for every subset of the attributes, which takes no
    more memory for more rows. Null is a value like others. Entries read ``name=value``, or
    ``name`` for null.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    entries = [F.concat_ws("=", F.lit(a), F.col(a).cast("string")) for a in attributes]
    marked = df.select(first_failure(rules if rules is not None else cleaning_rules()).isNotNull().cast("int").alias("rejected"),
                       *(e.alias(f"e{i}") for i, e in enumerate(entries)))
    names = marked.columns[1:]
    rejected = marked.where("rejected = 1")
    least = max(1, math.ceil(Fraction(str(share)) * rejected.count()))
    frequent = [r[0] for r in rejected.select(F.explode(F.array(*names)).alias("entry"))
                .groupBy("entry").count().where(F.col("count") >= least).collect()]
    known = marked.select("rejected", *(F.when(F.col(n).isin(frequent), F.col(n)).alias(n) for n in names))
    counts = known.groupBy(*names).agg(F.sum("rejected").alias("rejected_count"), F.count("*").alias("trip_count"))
    subsets = [s for size in range(1, len(names) + 1) for s in combinations(names, size)]
    fixed = F.explode(F.array(*(F.when(F.concat(*s).isNotNull(), F.array(*s)) for s in subsets))).alias("attributes")
    return (counts.select(fixed, "rejected_count", "trip_count").where("attributes IS NOT NULL").groupBy("attributes")
            .agg(F.sum("rejected_count").alias("rejected_count"), F.sum("trip_count").alias("trip_count"))
            .where(F.col("rejected_count") >= least))


def stray_months(df: DataFrame, ts: str = S.PICKUP, month_col: str = S.INGEST_MONTH) -> DataFrame:
    """Rows per (delivery month, pickup month) where the two differ; null pickups skipped."""
    pm = month_label(ts)
    stray = df.where(F.col(ts).isNotNull() & (pm != F.col(month_col)))
    return stray.groupBy(F.col(month_col), pm.alias("pickup_month")).agg(F.count(F.lit(1)).alias("row_count"))


def null_profile(df: DataFrame, cols: Sequence[str] = tuple(S.RAW_COLUMNS), by: str = S.INGEST_MONTH) -> DataFrame:
    """Per ``by`` value and column: the group's rows and how many hold null there.

    NaN is a value, not a null. One grouped pass computes every column's count.
    """
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    return agg.unpivot([by, "row_count"], list(cols), "column_name", "null_count").select(
        by, "column_name", "row_count", "null_count"
    )


def repeated_loads(loads: DataFrame, file_col: str = S.SOURCE_FILE) -> DataFrame:
    """Files appended more than once, with load count, first and last load and rows loaded."""
    agg = loads.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("row_count").alias("rows_loaded"),
    )
    return agg.where(F.col("loads") > 1)


def load_reconciliation(loads: DataFrame, delivered: DataFrame, file_col: str = S.SOURCE_FILE) -> DataFrame:
    """Each logged load beside the row count of the file it names.

    ``delivered`` holds the delivered rows with their file; it is reduced to one
    count per file (partial aggregation first, so one huge file is no hot spot)
    before meeting the load log. ``consistent`` is false for a partial or
    padded load, or a file no longer delivered.
    """
    per_file = delivered.groupBy(file_col).agg(F.count(F.lit(1)).alias("delivered_rows"))
    out = loads.join(per_file, file_col, "left").select(
        file_col, S.INGEST_MONTH, "load_id", "loaded_at", F.col("row_count").alias("logged_rows"),
        F.coalesce("delivered_rows", F.lit(0)).alias("delivered_rows"),
    )
    return out.withColumn("consistent", F.col("logged_rows") == F.col("delivered_rows"))


def repeated_rows(df: DataFrame, by: str = S.INGEST_MONTH) -> DataFrame:
    """Per ``by`` value: row groups that occur more than once and their extra copies.

    Rows compare on every column (NaN equals NaN, null equals null). The exact
    copies of a row are counted map-side first, so a group of millions of
    copies moves as one partial count per task.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return copies.groupBy(by).agg(
        F.count(F.lit(1)).alias("repeated_rows"), F.sum(F.col("_n") - 1).alias("extra_copies")
    )


def reconcile_counts(silver: DataFrame, daily: DataFrame, zone: DataFrame, day: str = S.EVENT_DATE) -> DataFrame:
    """Per day: silver rows, the daily gold count and the summed zone gold counts.

    All three sides are reduced to one row per day before the joins, so only
    day-sized inputs are joined.
    """
    s = silver.groupBy(day).agg(F.count(F.lit(1)).alias("silver_rows"))
    d = daily.select(day, F.col("trip_count").alias("daily_trip_count"))
    z = zone.groupBy(day).agg(F.sum("trip_count").alias("zone_trip_count"))
    out = s.join(d, day, "left").join(z, day, "left")
    consistent = F.coalesce(
        (F.col("silver_rows") == F.col("daily_trip_count")) & (F.col("silver_rows") == F.col("zone_trip_count")),
        F.lit(False),
    )
    return out.withColumn("consistent", consistent)


def malformed_csv_lines(lines: DataFrame, schema=S.RAW_SCHEMA, line_col: str = "line",
                        line_no: str = "line_no", file_col: str = S.SOURCE_FILE) -> DataFrame:
    """Data lines that do not fit the layout: wrong field count or a bad value.

    A field is a bad value when it is not empty but the CSV parser cannot read it
    as its column's type, so that it loads as null.
    """
    n = len(schema.fields)
    body = lines.where((F.col(line_no) > 1) & (F.regexp_replace(line_col, "\r$", "") != ""))

    def has_bad_value(parsed: Column) -> Column:
        bad = F.lit(False)
        for i, f in enumerate(schema.fields):
            t = parsed["texts"][f"c{i}"]
            bad = bad | (t.isNotNull() & (t != "") & parsed["typed"][f.name].isNull())
        return bad

    # As the item of an array, a line is parsed once for all its fields instead of once for each.
    parsed = F.struct(parse_csv_line(line_col, schema).alias("typed"), split_csv_fields(line_col, n).alias("texts"))
    bad = F.exists(F.array(parsed), has_bad_value)
    count = csv_field_count(line_col)
    problem = F.when(count != n, "field_count").when(bad, "bad_value")
    out = body.select(F.col(file_col), F.col(line_no), count.alias("field_count"), problem.alias("problem"))
    return out.where(F.col("problem").isNotNull())


def stale_days(layers: dict[str, DataFrame], current: DataFrame, day: str = S.EVENT_DATE) -> DataFrame:
    """Days that a layer still stores although ``current`` silver has no row for them, with their row counts.

    A rerun replaces only days that it has rows for, so a day lost from a delivery stays behind.
    """
    stored = None
    for name, table in layers.items():
        rows = table.groupBy(day).agg(F.count("*").alias("stored_rows")).select(F.lit(name).alias("layer"), day, "stored_rows")
        stored = rows if stored is None else stored.union(rows)
    return stored.join(current.select(day).distinct(), day, "left_anti").select("layer", day, "stored_rows")
