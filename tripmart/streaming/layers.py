"""Continuous silver and gold: the batch jobs' logic on streams of new files.

Silver is a stateless filter and projection, so each bronze row's fate depends
only on the row; the Parquet file sink's commit log makes output exactly-once
across restarts. Gold keeps one aggregation state per day (and zone labels) in
the checkpoint, with no watermark, so rows arriving late for an old day still
count. Each micro-batch emits the groups it changed and replaces just those day
partitions of the gold table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import schema as S
from tripmart.operators.metrics import TRIP_MEASURES, summarise
from tripmart.plans.gold import labelled_trips
from tripmart.plans.layout import GOLD_DAILY_SCHEMA, GOLD_ZONE_SCHEMA, SILVER_TABLE_SCHEMA
from tripmart.plans.silver import clean
from tripmart.sources.storage import discard, is_streamed, materialise, path_exists, read_table, replace_partitions

MAX_FILES_PER_TRIGGER = 200


def read_stream(spark: SparkSession, table: str, schema, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """New Parquet files of a partitioned table, as a stream with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(table)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_silver_stream(spark: SparkSession, bronze: str, silver: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Clean bronze rows into silver as they arrive; late rows are dropped on arrival.

    ``silver`` is a table of the stream's own: Spark reads only what the stream wrote there.
    """
    if path_exists(spark, silver) and not is_streamed(spark, silver):
        raise ValueError(f"{silver} is written by batch jobs; stream into a table of its own")
    rows = clean(read_stream(spark, bronze, S.BRONZE_SCHEMA)).select(*SILVER_TABLE_SCHEMA.fieldNames())
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(S.EVENT_DATE)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(silver)


def upsert_days(batch: DataFrame, gold: str, keys: Sequence[str], schema, staging: str) -> None:
    """Merge changed groups into their day partitions of ``gold``.

    A day partition is rewritten whole: its stored groups that did not change,
    plus the changed ones. The merged days are staged first, because a job
    cannot overwrite the partitions it reads.
    """
    spark = batch.sparkSession
    days = batch.select(S.EVENT_DATE).distinct()
    current = read_table(spark, gold, schema, may_be_missing=True).join(days, S.EVENT_DATE, "left_semi")
    unchanged = current.join(batch.select(*keys), list(keys), "left_anti")
    merged = unchanged.unionByName(batch.select(*schema.fieldNames()))
    staged = materialise(merged, staging)
    replace_partitions(staged, gold, S.EVENT_DATE)
    discard(staged)


def _start_gold(updates: DataFrame, gold: str, keys: Sequence[str], schema, checkpoint: str,
                available_now: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_days(batch, gold, keys, schema, f"{checkpoint}/staging/tripmart-batch-{batch_id}-{uuid.uuid4().hex[:8]}")
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _silver_rows(spark: SparkSession, silver: str, append_only: bool) -> DataFrame:
    """New silver rows; a table that may be rebuilt is refused, as its old rows would count again."""
    if not (append_only or is_streamed(spark, silver)):
        raise ValueError(f"{silver} is not written by a stream; pass append_only=True if its days are never rebuilt")
    return read_stream(spark, silver, SILVER_TABLE_SCHEMA)


def start_gold_daily_stream(spark: SparkSession, silver: str, gold: str, checkpoint: str,
                            available_now: bool = True, append_only: bool = False) -> StreamingQuery:
    """Maintain the ten daily measures; each batch rewrites the days it changed."""
    rows = _silver_rows(spark, silver, append_only)
    updates = summarise(rows, [S.EVENT_DATE], TRIP_MEASURES)
    return _start_gold(updates, gold, [S.EVENT_DATE], GOLD_DAILY_SCHEMA, checkpoint, available_now)


def start_gold_zone_stream(spark: SparkSession, silver: str, lookup: DataFrame, gold: str, checkpoint: str,
                           available_now: bool = True, keys: Sequence[str] = tuple(S.PICKUP_LABELS),
                           append_only: bool = False) -> StreamingQuery:
    """Maintain per-day, per-zone measures; the lookup is a static broadcast side."""
    rows = labelled_trips(_silver_rows(spark, silver, append_only), lookup)
    updates = summarise(rows, [S.EVENT_DATE, *keys], TRIP_MEASURES)
    return _start_gold(updates, gold, [S.EVENT_DATE, *keys], GOLD_ZONE_SCHEMA, checkpoint, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_back(spark: SparkSession, table: str, schema) -> DataFrame:
    """A streamed table with declared types, columns in schema order."""
    return spark.read.schema(schema).parquet(table).select(*[F.col(c) for c in schema.fieldNames()])
