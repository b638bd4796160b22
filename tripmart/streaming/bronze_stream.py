"""Continuous bronze ingest: load landing files as they arrive, each file once.

The stream source is the landing folder's file listing (``binaryFile`` with the
contents pruned, so only paths and lengths are read). Structured Streaming's
checkpoint remembers which files it has offered; each micro-batch then appends
the offered files that are still pending, conformed and stamped, and logs the
load before and after. A replayed micro-batch first undoes what a stopped one
left, so a restart at any point loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import schema as S
from tripmart.operators.conform import with_lineage
from tripmart.plans.bronze import begin_load, finish_load, loaded_files, run_start, undo_unfinished
from tripmart.plans.layout import Layout
from tripmart.sources.landing import (
    BINARY_FILE_SCHEMA,
    DATA_FILE,
    MONTH_IN_PATH,
    file_name,
    logical_path,
    pending_files,
    read_conformed_files,
    read_landing_csv_files,
)
from tripmart.sources.storage import append_partitions

# Files offered to one micro-batch; bounds the per-batch file list.
MAX_FILES_PER_TRIGGER = 200


def ingest_batch(spark: SparkSession, layout: Layout, offered: DataFrame, root: str, uri: str | None,
                 log: DataFrame | None, system: str) -> int:
    """Append the pending files among ``offered``; returns the number of files loaded.

    ``offered`` holds each file's physical ``path``, its ``file_path`` as
    ``_metadata.file_path`` spells it (the spelling lineage records, so a name
    with spaces compares equal) and its ``length``. Only the offered file list,
    bounded by the trigger size, reaches the driver.
    """
    undo_unfinished(spark, layout)
    at = run_start()
    listing = offered.select(logical_path(F.col("file_path"), root, uri).alias("file_path"),
                             F.col("length").alias("size_bytes"), F.col("path").alias("_physical"))
    pending = pending_files(listing, loaded_files(spark, layout, log))
    rows = pending.join(listing.select("file_path", "_physical"), "file_path").collect()
    if not rows:
        return 0
    files = spark.createDataFrame([(r["file_path"], r[S.INGEST_MONTH]) for r in rows],
                                  f"file_path string, {S.INGEST_MONTH} string")
    parquet = [r["_physical"] for r in rows if r["file_format"] == "parquet"]
    csv = [r["_physical"] for r in rows if r["file_format"] == "csv"]
    started = begin_load(spark, layout, files, at)
    parts = [read_conformed_files(spark, parquet, root=root, uri=uri, source_col="_file")] if parquet else []
    if csv:
        parts.append(read_landing_csv_files(spark, csv, root=root, uri=uri, source_col="_file"))
    body = parts[0]
    for p in parts[1:]:
        body = body.unionByName(p)
    month = F.regexp_extract("_file", MONTH_IN_PATH, 1)
    stamped = with_lineage(body, month, system, at, source="_file").select(*S.BRONZE_COLUMNS)
    append_partitions(stamped, layout.bronze, S.INGEST_MONTH)
    finish_load(spark, layout, started, at)
    return len(rows)


def start_bronze_stream(spark: SparkSession, landing_root: str, layout: Layout, uri: str | None = None,
                        log: DataFrame | None = None, system: str = S.SOURCE_SYSTEM, available_now: bool = True,
                        max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
                        checkpoint: str | None = None) -> StreamingQuery:
    """Start ingesting ``landing_root`` into ``layout``'s bronze.

    ``uri`` is the root the load log knows the landing area by; ``log`` is an
    existing load log to honour. With ``available_now`` the query processes
    what has arrived and stops; otherwise it keeps polling.
    """
    listing = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_root)
        .select("path", F.col("_metadata.file_path").alias("file_path"), "length")
        .where(file_name("path").rlike(DATA_FILE))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch.sparkSession, layout, batch, landing_root, uri, log, system)

    writer = listing.writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint or f"{layout.checkpoints}/bronze"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
