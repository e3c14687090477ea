"""Arithmetic on timezone-naive timestamps.

Spark's ``timestamp_diff`` and ``date_trunc`` convert through the session time zone, which shifts
timestamps in a daylight-saving gap. These expressions operate directly on ``timestamp_ntz``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schema import TIME

SECONDS_PER_DAY = 86_400


def time_literal(timestamp: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast(TIME)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as a double, which is exact for whole seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def days_before(timestamp: Column, days: float) -> Column:
    return timestamp - F.lit(timedelta(days=days))


def days_after(timestamp: Column, days: float) -> Column:
    return timestamp + F.lit(timedelta(days=days))


def in_lookback_window(timestamp: Column, end: Column, days: float) -> Column:
    """Return whether ``timestamp`` is in the half-open interval ``(end - days, end]``."""
    return (timestamp > days_before(end, days)) & (timestamp <= end)


def round_to_second(timestamp: Column) -> Column:
    """Round half up to whole seconds, matching the precision of stored receipts."""
    shifted = timestamp + F.lit(timedelta(milliseconds=500))
    fraction = F.extract(F.lit("SECOND"), shifted) % 1
    return shifted - F.make_dt_interval(secs=fraction)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(timestamp: Column) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    date = timestamp.cast("date")
    return F.year(date) * 12 + F.month(date)
