"""Schema rules: conform drifted deliveries, stamp lineage, require columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schema as S

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _to_type(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert one column; values needing no conversion pass unchanged."""
    if source == target:
        return c
    if isinstance(target, T.IntegerType) and isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        d = c.cast("double")
        # The range test comes first: it is false for NaN and infinities.
        whole = (d >= _INT_MIN) & (d <= _INT_MAX) & (d == F.floor(d))
        return F.when(whole, d.cast("int"))
    return c.try_cast(target)


def conform(df: DataFrame, target: T.StructType = S.RAW_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``target``'s columns by name, ignoring case, converted to its types.

    Long ids become int (null outside int range); fractional doubles bound for an
    int column become null. A target column the input lacks is all null; input
    columns outside ``target`` and ``keep`` are dropped. ``keep`` columns follow
    unchanged.
    """
    by_lower: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        by_lower.setdefault(f.name.lower(), f)
    cols: list[Column] = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(_to_type(F.col(f"`{src.name}`"), src.dataType, f.dataType).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def require_columns(df: DataFrame, names: Sequence[str] = tuple(S.ZONE_GOLD_INPUTS)) -> DataFrame:
    """``df`` projected on ``names``; raises ``ValueError`` listing the missing ones, sorted.

    Names are matched case-sensitively. The check reads only the schema.
    """
    present = set(df.columns)
    missing = sorted(n for n in names if n not in present)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def with_lineage(df: DataFrame, month: str | Column, system: str = S.SOURCE_SYSTEM,
                 at: dt.datetime | None = None, source: Column | str = S.SOURCE_FILE) -> DataFrame:
    """Add ``ingest_month``, ``_ingested_at``, ``_source_file`` and ``_source_system``.

    ``at`` is the load's start time, one value for every row; by default the
    query's own start time. ``source`` gives each row's file.
    """
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    src = F.col(source) if isinstance(source, str) else source
    mon = F.lit(month) if isinstance(month, str) else month
    return df.withColumns(
        {
            S.INGEST_MONTH: mon.cast("string"),
            S.INGESTED_AT: stamp,
            S.LINEAGE_FILE: src.cast("string"),
            S.LINEAGE_SYSTEM: F.lit(system),
        }
    )
