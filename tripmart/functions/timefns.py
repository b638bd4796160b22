"""Wall-clock date and time helpers for trip timestamps (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000

_MONTH = re.compile(r"(\d{4})-(\d{2})")
_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def event_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp; no time-zone shift for NTZ input."""
    return F.to_date(ts)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero, as a long.

    59 seconds give 0, 119 seconds give 1 and -90 seconds give -1. The difference
    of two wall-clock timestamps is an interval that involves no time zone, so a
    daylight-saving change never adds or removes an hour.
    """
    iv = (F.col(end) if isinstance(end, str) else end) - (F.col(start) if isinstance(start, str) else start)
    days = F.extract(F.lit("DAY"), iv).cast("long")
    hours = F.extract(F.lit("HOUR"), iv).cast("long")
    minutes = F.extract(F.lit("MINUTE"), iv).cast("long")
    return days * 1440 + hours * 60 + minutes


def month_label(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp or date, taken from its calendar date."""
    return F.date_format(F.to_date(ts), "yyyy-MM")


def parse_month(month: str) -> dt.date:
    """First day of a ``YYYY-MM`` month; raises ``ValueError`` on anything else."""
    m = _MONTH.fullmatch(month) if isinstance(month, str) else None
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), 1)


def parse_day(day: str | dt.date) -> dt.date:
    """A ``YYYY-MM-DD`` day as a date; raises ``ValueError`` on anything else."""
    if isinstance(day, dt.date):
        return day
    if not isinstance(day, str) or not _DAY.fullmatch(day):
        raise ValueError(f"date must be YYYY-MM-DD, got {day!r}")
    return dt.date.fromisoformat(day)


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """Half-open ``[first day, first day of next month)`` of a ``YYYY-MM`` month."""
    first = parse_month(month)
    nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return first, nxt


def micros(ts: Column | str) -> Column:
    """A wall-clock timestamp as microseconds since 1970, every day having 24 hours."""
    day = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (day * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(ts) if isinstance(ts, str) else ts) * 1_000_000).cast("long")


def hour_index(at: Column | str) -> Column:
    """The clock hour that holds a time from :func:`micros`, counted from 1970."""
    return F.floor((F.col(at) if isinstance(at, str) else at) / F.lit(HOUR_MICROS)).cast("long")


def hour_start(hour: Column | str) -> Column:
    """The wall-clock time at which an hour from :func:`hour_index` begins."""
    hour = F.col(hour) if isinstance(hour, str) else hour
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hour / 24).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.pmod(hour, F.lit(24)).cast("int"))


def date_of_day(day: Column | str) -> Column:
    """The date that lies ``day`` days after 1970-01-01."""
    return F.date_add(F.lit("1970-01-01").cast("date"), (F.col(day) if isinstance(day, str) else day).cast("int"))


def time_of_micros(at: Column | str) -> Column:
    """The wall-clock time of a number from :func:`micros`."""
    at = F.col(at) if isinstance(at, str) else at
    hour = hour_index(at)
    seconds = ((at - hour * HOUR_MICROS).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    return hour_start(hour) + F.make_dt_interval(secs=seconds)
