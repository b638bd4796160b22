"""Silver: valid trips of a delivery month with date, duration and fare per mile.

Cleaning is one filter and one projection over the bronze scan. The month guard drops rows picked up outside their delivery month,
which is what makes replacing day partitions safe: a stray December row in
January's files could otherwise replace a whole December day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.operators.derive import with_trip_measures
from tripmart.operators.periods import Period
from tripmart.operators.rules import apply_rules, cleaning_rules
from tripmart.plans.layout import SILVER_TABLE_SCHEMA, Layout
from tripmart.sources.storage import is_streamed, read_partition, read_table, replace_partitions


def clean(bronze: DataFrame, month: str | None = None) -> DataFrame:
    """Kept rows of ``bronze`` (of ``month``, or each row's own month) plus derived columns.

    Every input column is carried; repeated rows stay repeated.
    """
    df = bronze if month is None else bronze.where(F.col(S.INGEST_MONTH) == month)
    return with_trip_measures(apply_rules(df, cleaning_rules(month)))


def run_silver(spark: SparkSession, layout: Layout, month: str, rebalance: bool = True) -> DataFrame:
    """Rebuild silver's days from bronze month ``month``; other days are untouched.

    Returns the silver rows of that month's days, read back. The month guard
    puts every row of bronze month ``month`` on a day of that month, so the
    read-back prunes silver to those day partitions.

    With ``rebalance`` the rows are first rebalanced by day under adaptive
    execution, which splits big days and merges small ones into files of the
    advisory partition size, at the cost of one shuffle. Without it each scan
    task writes one file per day that it holds.

    A silver table that a stream writes is refused: Spark would ignore the
    files of this job.
    """
    if is_streamed(spark, layout.silver):
        raise ValueError(f"{layout.silver} is written by a stream; rebuild days in a table of their own")
    bronze = read_partition(spark, layout.bronze, S.INGEST_MONTH, month, S.BRONZE_SCHEMA)
    cleaned = clean(bronze, month).select(*[f.name for f in SILVER_TABLE_SCHEMA.fields])
    if rebalance:
        cleaned = cleaned.hint("rebalance", S.EVENT_DATE)
    replace_partitions(cleaned, layout.silver, S.EVENT_DATE)
    return read_silver(spark, layout).where(Period(month=month).predicate())


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """The silver table with declared types, columns in table order."""
    df = read_table(spark, layout.silver, SILVER_TABLE_SCHEMA)
    return df.select(*[f.name for f in SILVER_TABLE_SCHEMA.fields])
