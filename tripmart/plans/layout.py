"""Where each layer of the trip mart lives, and the schemas it is read back with."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from tripmart import schema as S
from tripmart.operators.metrics import TRIP_MEASURES

SILVER_TABLE_SCHEMA = T.StructType(
    S.BRONZE_SCHEMA.fields
    + [
        T.StructField(S.EVENT_DATE, T.DateType()),
        T.StructField(S.DURATION, T.LongType()),
        T.StructField(S.FARE_PER_MILE, T.DoubleType()),
    ]
)

_MEASURE_FIELDS = [
    T.StructField(m.name, T.LongType() if m.kind == "count" else T.DoubleType()) for m in TRIP_MEASURES
]
GOLD_DAILY_SCHEMA = T.StructType([T.StructField(S.EVENT_DATE, T.DateType())] + _MEASURE_FIELDS)
GOLD_ZONE_SCHEMA = T.StructType(
    [T.StructField(S.EVENT_DATE, T.DateType())]
    + [T.StructField(c, T.StringType()) for c in S.PICKUP_LABELS]
    + _MEASURE_FIELDS
)
GOLD_RATES_SCHEMA = T.StructType(
    [T.StructField(S.EVENT_DATE, T.DateType())]
    + [T.StructField(c, T.StringType()) for c in S.PICKUP_LABELS]
    + [
        T.StructField("trip_count", T.LongType()),
        T.StructField("nan_count", T.LongType()),
        T.StructField("inf_count", T.LongType()),
        T.StructField("rates", T.BinaryType()),
    ]
)
QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField(S.INGEST_MONTH, T.StringType()),
    ]
)
LOADS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField(S.INGEST_MONTH, T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
    ]
)


STARTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField(S.INGEST_MONTH, T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("undone", T.BooleanType()),
    ]
)
OPEN_DAYS_SCHEMA = T.StructType(
    [
        T.StructField(S.EVENT_DATE, T.DateType()),
        T.StructField("with_late", T.BooleanType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("done", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    """Table folders of one trip mart under ``root`` (any Hadoop URI)."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def gold_daily(self) -> str:
        return self._p("gold_daily")

    @property
    def gold_zone(self) -> str:
        return self._p("gold_daily_by_zone")

    @property
    def gold_rates(self) -> str:
        """Summaries of fare per mile, per day and pickup zone."""
        return self._p("gold_rates_by_zone")

    @property
    def quality(self) -> str:
        return self._p("quality_gate")

    @property
    def loads(self) -> str:
        return self._p("bronze_loads")

    @property
    def load_starts(self) -> str:
        return self._p("bronze_load_starts")

    @property
    def open_days(self) -> str:
        """Days that corrections have to rebuild, and those that they finished."""
        return self._p("open_days")

    @property
    def silver_stream(self) -> str:
        """Silver that a stream writes; batch jobs rebuild days, so they keep a table of their own."""
        return self._p("silver_stream")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def checkpoints(self) -> str:
        return self._p("_checkpoints")
