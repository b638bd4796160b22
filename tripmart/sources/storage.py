"""Partitioned Parquet layers: append, replace partitions, read back with a schema.

Write modes are passed per write, never taken from the session, so a static
overwrite can never erase partitions a batch does not hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_partitions(df: DataFrame, table: str, by: Sequence[str] | str) -> None:
    """Append ``df`` under ``table`` partitioned by ``by``; earlier rows stay as they are.

    Appending the same batch twice stores it twice.
    """
    df.write.mode("append").partitionBy(*([by] if isinstance(by, str) else by)).parquet(table)


def replace_partitions(df: DataFrame, table: str, by: Sequence[str] | str) -> None:
    """Replace exactly the partitions present in ``df``; every other partition is kept.

    A partition the batch no longer has rows for keeps its old files.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*([by] if isinstance(by, str) else by))
        .parquet(table)
    )


def replace_partition(df: DataFrame, table: str, by: str, value: str) -> None:
    """Replace the one partition ``by=value`` with ``df``, which may be empty."""
    df.drop(by).write.mode("overwrite").parquet(_folder(table, by, value))


def empty_partition(spark: SparkSession, table: str, by: str, value: str, schema: T.StructType) -> None:
    """Leave the partition ``by=value`` without rows, if the table has it."""
    if path_exists(spark, _folder(table, by, value)):
        replace_partition(spark.createDataFrame([], schema), table, by, value)


def _folder(table: str, by: str, value: str) -> str:
    return f"{table.rstrip('/')}/{by}={value}"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(found)


def is_streamed(spark: SparkSession, table: str) -> bool:
    """Whether a stream writes ``table``; Spark then reads only the files in the stream's own log."""
    return path_exists(spark, f"{table.rstrip('/')}/_spark_metadata")


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None,
               may_be_missing: bool = False) -> DataFrame:
    """A partitioned table with partition values recovered from folder names.

    With ``schema`` the columns come back with the declared types: a date
    partition stays a date, a month label stays text. A table that was never
    written is an error, or empty if it ``may_be_missing``.
    """
    if may_be_missing and not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(table)


def read_partition(spark: SparkSession, table: str, col: str, value: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """One partition by its folder; ``basePath`` keeps the partition column.

    With ``schema``, a partition that a written table does not have is empty.
    """
    folder = _folder(table, col, value)
    if schema is not None and path_exists(spark, table) and not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", table)
    return (reader if schema is None else reader.schema(schema)).parquet(folder)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs keep intermediate tables there, never on a machine-local disk.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tripmart-{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used before a job overwrites a table it also reads. ``path`` must not exist.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`materialise` wrote in this run, once nothing reads it any more."""
    spark = table.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        if folder.rsplit("/", 1)[1].startswith("tripmart-"):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
