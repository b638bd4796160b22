"""Lookup preparation and enrichment of trips with pickup-zone labels.

The zone lookup arrives as text with dirty keys. It is projected to an int key,
cleaned of unusable keys and reduced to one row per key, so the many-to-one
join can never multiply trips. The join broadcasts the lookup only after
checking its row count, and falls back to a shuffle join beyond that bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.parsing import parse_int_key

# Largest side, in rows and in approximate bytes, that a join ships to every
# executor; beyond either bound the join shuffles instead.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 64 << 20


def prepare_dimension(df: DataFrame, key: str = S.ZONE_KEY, labels: Sequence[str] = tuple(S.ZONE_LABELS),
                      names: Sequence[str] = tuple(S.PICKUP_LABELS)) -> DataFrame:
    """Parse the text key to int and rename the labels; one row per input row."""
    return df.select(parse_int_key(key).alias(key), *[F.col(c).alias(n) for c, n in zip(labels, names)])


def drop_null_keys(df: DataFrame, key: str = S.ZONE_KEY) -> DataFrame:
    """Rows whose parsed key is present."""
    return df.where(F.col(key).isNotNull())


def one_per_key(df: DataFrame, key: str = S.ZONE_KEY, labels: Sequence[str] = tuple(S.PICKUP_LABELS)) -> DataFrame:
    """One row per key: the smallest label tuple, compared in order, null first.

    Deterministic, unlike keeping whichever duplicate a task happened to see.
    """
    best = F.min(F.struct(*[F.col(c) for c in labels])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in labels])


def zone_lookup(zones: DataFrame) -> DataFrame:
    """The delivered zone table made ready to join: int key, pickup labels, unique keys."""
    return one_per_key(drop_null_keys(prepare_dimension(zones)))


def broadcast_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of ``df``, measured in one aggregate pass.

    Bytes are the summed length of each row written as JSON, which tracks the
    size of the text labels that dominate a lookup row.
    """
    width = F.length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    r = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("b")).first()
    return int(r["n"]), int(r["b"])


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``dim`` with a broadcast hint when measured within both bounds, else as is.

    The side is small and deterministic, so it is measured and then recomputed
    for the broadcast rather than cached for the life of the session.
    """
    rows, size = broadcast_size(dim)
    return F.broadcast(dim) if rows <= max_rows and size <= max_bytes else dim


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str = S.PICKUP_ZONE, dim_key: str = S.ZONE_KEY,
           max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Many-to-one left join; every fact row survives, the dimension key is dropped.

    ``dim`` must hold each key at most once (see :func:`one_per_key`). Null and
    unmatched fact keys get null labels.
    """
    d = checked_broadcast(dim, max_broadcast_rows)
    joined = fact.join(d, fact[fact_key] == d[dim_key], "left")
    return joined.drop(d[dim_key])


def fill_labels(df: DataFrame, cols: Sequence[str] = tuple(S.PICKUP_LABELS),
                default: str = S.UNKNOWN_LABEL) -> DataFrame:
    """Replace null in each label column separately with ``default``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(default)) for c in cols})


def unmatched_keys(fact: DataFrame, dim: DataFrame, fact_key: str = S.PICKUP_ZONE,
                   dim_key: str = S.ZONE_KEY, count_col: str = "trip_count",
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Fact rows per key value that is null or absent from ``dim``.

    An anti join against the broadcast lookup keeps the fact side unshuffled;
    only the per-key partial counts move.
    """
    d = checked_broadcast(dim.select(dim_key), max_broadcast_rows)
    missing = fact.join(d, fact[fact_key] == d[dim_key], "left_anti")
    return missing.groupBy(fact_key).agg(F.count(F.lit(1)).alias(count_col))


def audit_keys(df: DataFrame, key: str = S.ZONE_KEY) -> DataFrame:
    """Lookup rows unusable as a clean key, with the first issue that applies.

    ``null_key`` (no key), ``bad_key`` (not a whole number after trimming) or
    ``duplicate_key`` (the parsed key is held by more than one row).
    """
    parsed = parse_int_key(key)
    # Rows without a usable key are spread out; only equal keys must meet.
    spread = F.when(parsed.isNull(), F.xxhash64(*df.columns))
    holders = F.count(F.lit(1)).over(Window.partitionBy(parsed, spread))
    issue = (
        F.when(F.col(key).isNull(), "null_key")
        .when(parsed.isNull(), "bad_key")
        .when(holders > 1, "duplicate_key")
    )
    return df.withColumn("issue", issue).where(F.col("issue").isNotNull())


def label_merges(dim: DataFrame, key: str = S.ZONE_KEY, labels: Sequence[str] = tuple(S.PICKUP_LABELS)) -> DataFrame:
    """Label tuples held by two or more keys, with the keys in ascending order."""
    grouped = dim.groupBy(*labels).agg(
        F.sort_array(F.collect_list(key)).alias("location_ids"), F.count(F.lit(1)).alias("id_count")
    )
    return grouped.where(F.col("id_count") >= 2)
