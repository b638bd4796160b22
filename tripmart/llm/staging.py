"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.storage import discard, materialise, scratch_path

__all__ = ["discard", "stage"]

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_removed(spark: SparkSession):
    """Let Spark delete a finished write's shuffle files; the written table replaces them."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under ``spark.checkpoint.dir`` and read it back.

    This cuts lineage: a lost executor costs a reread, never a recomputation.
    """
    with _shuffle_files_removed(df.sparkSession):
        return materialise(df, scratch_path(df.sparkSession, name))
