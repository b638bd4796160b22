"""Landing folders: monthly delivery files, their listing and which are pending.

Landing files live in ``<root>/ingest_month=YYYY-MM/``. A folder can hold both
Parquet and CSV deliveries, zero-byte failed downloads, ``_SUCCESS`` markers and
hidden checksum files; only non-empty ``.parquet`` or ``.csv`` data files count.

File identity is the path as Spark's ``_metadata.file_path`` spells it. When the
landing area is mounted somewhere other than where the load log recorded it,
``uri`` names the recorded root and physical paths are rewritten to it.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schema as S
from tripmart.functions.parsing import CSV_OPTIONS, decimals_as_text, is_decimal, parse_decimal
from tripmart.operators.conform import conform

DATA_FILE = r"^[^._/][^/]*\.(parquet|csv)$"
MONTH_IN_PATH = r"ingest_month=(\d{4}-\d{2})"


def month_dir(root: str, month: str) -> str:
    return f"{root.rstrip('/')}/ingest_month={month}"


def file_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def logical_path(physical: Column, root: str | None, uri: str | None) -> Column:
    """Rewrite a physical file path under ``root`` to the same path under ``uri``.

    ``root`` is an absolute path or URI; local roots are compared in the
    ``file:/...`` spelling Spark uses for file paths.
    """
    if not uri or not root:
        return physical
    qualified = root.rstrip("/")
    if qualified.startswith("file://"):
        qualified = "file:" + qualified[len("file://"):]
    elif qualified.startswith("/"):
        qualified = "file:" + qualified
    return F.when(physical.startswith(qualified), F.concat(F.lit(uri.rstrip("/")),
                  F.substring(physical, len(qualified) + 1, 1 << 30))).otherwise(physical)


def source_path(root: str | None = None, uri: str | None = None) -> Column:
    """Each row's file path, in the spelling the load log uses."""
    return logical_path(F.col("_metadata.file_path"), root, uri)


BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def data_files(spark: SparkSession, folder: str, ext: str) -> list[str]:
    """Non-empty, non-hidden ``*.ext`` files directly in ``folder``.

    Reads the listing only (file contents are pruned away). The list is file
    metadata, as Spark's own file index holds on the driver.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", f"*.{ext}")
            .load(folder)
            .where((F.col("length") > 0) & file_name("path").rlike(DATA_FILE))
            .select("path")
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return []
        raise
    return sorted(r["path"] for r in listing.collect())


def read_landing_parquet(spark: SparkSession, root: str, month: str, uri: str | None = None,
                         source_col: str = S.SOURCE_FILE) -> DataFrame | None:
    """Every non-empty ``.parquet`` data file of one month folder, with the files' own schema.

    Zero-byte failed downloads, other extensions, hidden and marker files and
    other months contribute nothing. Columns that only some files hold are null
    for the others; files whose types conflict are an error, and
    :func:`read_landing_conformed` reads them. Adds ``source_col`` with each
    row's file. Returns None when the month has no Parquet data file.
    """
    files = data_files(spark, month_dir(root, month), "parquet")
    if not files:
        return None
    df = spark.read.option("mergeSchema", True).parquet(*files)
    return df.withColumn(source_col, source_path(root, uri))


def read_landing_conformed(spark: SparkSession, root: str, month: str, target: T.StructType = S.RAW_SCHEMA,
                           uri: str | None = None, source_col: str = S.SOURCE_FILE) -> DataFrame | None:
    """Every non-empty Parquet file of one month, each conformed by name to ``target``.

    Files whose schemas merge (same types, columns possibly missing) are read
    as one relation; Spark merges their footers in one parallel job. When the
    types conflict, as between an older delivery with long ids and a newer one,
    files that do merge are read as one relation and conformed before the union.
    Returns None when the month has no Parquet data file.
    """
    return read_conformed_files(spark, data_files(spark, month_dir(root, month), "parquet"), target, root, uri, source_col)


def _mergeable(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """Runs of ``files`` whose schemas merge, each with its merged schema.

    Spark reads the footers of a run in one parallel job. A run with a conflict is halved: neighbours mostly
    come from the same delivery, so few runs are tried however many files there are.
    """
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*files).schema, files)]
    except Exception as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
    half = len(files) // 2
    return _mergeable(spark, files[:half]) + _mergeable(spark, files[half:])


def read_conformed_files(spark: SparkSession, files: list[str], target: T.StructType = S.RAW_SCHEMA,
                         root: str | None = None, uri: str | None = None,
                         source_col: str = S.SOURCE_FILE) -> DataFrame | None:
    """The given Parquet files as :func:`read_landing_conformed` reads a month's; None without files."""
    if not files:
        return None
    alike: dict[str, list[str]] = {}
    for schema, same in _mergeable(spark, sorted(files)):
        alike.setdefault(schema.json(), []).extend(same)
    parts = [spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*same) for schema, same in alike.items()]
    out = None
    for df in parts:
        df = conform(df.withColumn(source_col, source_path(root, uri)), target, keep=[source_col])
        out = df if out is None else out.unionByName(df)
    return out


def read_landing_csv_files(spark: SparkSession, paths: list[str] | str, schema: T.StructType = S.RAW_SCHEMA,
                           root: str | None = None, uri: str | None = None, source_col: str = S.SOURCE_FILE,
                           enforce_schema: bool = True, glob: str | None = None) -> DataFrame:
    """CSV trip files, header skipped, fields bound to ``schema`` by position.

    Empty lines give no row; unparsable values, empty fields and missing
    trailing fields are null; fields past the schema are ignored. With
    ``enforce_schema=False`` Spark matches header names instead of positions.
    """
    reader = (
        spark.read.schema(decimals_as_text(schema))
        .options(**CSV_OPTIONS)
        .option("header", True)
        .option("enforceSchema", enforce_schema)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(paths).withColumn(source_col, source_path(root, uri))
    return df.withColumns({f.name: parse_decimal(f.name, f.dataType) for f in schema.fields if is_decimal(f)})


def read_landing_csv(spark: SparkSession, root: str, month: str, schema: T.StructType = S.RAW_SCHEMA,
                     uri: str | None = None, source_col: str = S.SOURCE_FILE,
                     enforce_schema: bool = True) -> DataFrame:
    """Every ``.csv`` file of one month folder, read as :func:`read_landing_csv_files` does."""
    return read_landing_csv_files(spark, month_dir(root, month), schema, root, uri, source_col, enforce_schema,
                                  glob="*.csv")


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A quoted CSV with a header, every column as text, empty fields null.

    Values are kept byte for byte, surrounding spaces included.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def list_files(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    """Listing of every visible file under ``root``: (file_path, size_bytes, modified_at).

    File contents are never read; only the listing and lengths are.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return df.select(
        source_path(root, uri).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def pending_files(listing: DataFrame, loaded: DataFrame, loaded_col: str = S.SOURCE_FILE) -> DataFrame:
    """Non-empty data files of the listing that the load log does not name.

    Output: ``file_path``, ``ingest_month`` (from the folder name),
    ``file_format`` (from the extension) and ``size_bytes``. Paths compare
    exactly; a file loaded twice is simply loaded.
    """
    name = file_name("file_path")
    data = listing.where((F.col("size_bytes") > 0) & name.rlike(DATA_FILE))
    done = loaded.select(F.col(loaded_col).alias("_loaded")).distinct()
    todo = data.join(done, data["file_path"] == done["_loaded"], "left_anti")
    return todo.select(
        "file_path",
        F.regexp_extract("file_path", MONTH_IN_PATH, 1).alias(S.INGEST_MONTH),
        F.regexp_extract(name, r"\.(parquet|csv)$", 1).alias("file_format"),
        "size_bytes",
    )
