"""Incremental slices of a date-partitioned table: one day, a range, a month or all.

Slices are plain range predicates on the date column, so on a table partitioned
by that column Spark prunes folders instead of reading them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schema as S
from tripmart.functions.timefns import month_bounds, parse_day


@dataclass(frozen=True)
class Period:
    """A validated period. At most one of the forms is set; none means all days."""

    day: dt.date | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    month: str | None = None

    @classmethod
    def choose(cls, day: str | dt.date | None = None, start: str | dt.date | None = None,
               end: str | dt.date | None = None, month: str | None = None) -> Period:
        """Pick the period by precedence: day, complete range, month, everything.

        A range with one end, or a malformed day, range end or month, raises
        ``ValueError`` instead of silently widening the period.
        """
        if (start is None) != (end is None):
            raise ValueError("a date range needs both start and end")
        if start is not None:
            start, end = parse_day(start), parse_day(end)
        if month is not None:
            month_bounds(month)
        if day is not None:
            return cls(day=parse_day(day))
        if start is not None:
            return cls(start=start, end=end)
        if month is not None:
            return cls(month=month)
        return cls()

    def predicate(self, date_col: str = S.EVENT_DATE) -> Column:
        d = F.col(date_col)
        if self.day is not None:
            return d == F.lit(self.day)
        if self.start is not None:
            return d.between(F.lit(self.start), F.lit(self.end))
        if self.month is not None:
            first, nxt = month_bounds(self.month)
            return (d >= F.lit(first)) & (d < F.lit(nxt))
        return F.lit(True)

    @property
    def is_everything(self) -> bool:
        return self.day is None and self.start is None and self.month is None


def slice_period(df: DataFrame, day=None, start=None, end=None, month=None,
                 date_col: str = S.EVENT_DATE) -> DataFrame:
    """Rows of ``df`` in the period chosen by :meth:`Period.choose`."""
    period = Period.choose(day=day, start=start, end=end, month=month)
    return df.where(period.predicate(date_col))
