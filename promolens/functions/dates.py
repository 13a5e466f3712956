"""Date parameters and windows.

Nothing reads the clock: every report gets its ``as_of`` day (the day after the
last day of data it reports on) from the caller.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def to_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def add_months(day: DateLike, months: int) -> dt.date:
    """Calendar month arithmetic with end-of-month clamping, like Spark's ``add_months``."""
    d = to_date(day)
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(d.day, last))


def month_bounds(month: str | DateLike) -> tuple[dt.date, dt.date]:
    """First and last day of a ``yyyy-MM`` month (or of the month of a date)."""
    if isinstance(month, str) and len(month) == 7:
        first = dt.date(int(month[:4]), int(month[5:7]), 1)
    else:
        d = to_date(month)
        first = dt.date(d.year, d.month, 1)
    last = dt.date(first.year, first.month, calendar.monthrange(first.year, first.month)[1])
    return first, last


def month_text(day: DateLike) -> str:
    d = to_date(day)
    return f"{d.year:04d}-{d.month:02d}"


def lit_date(day: DateLike) -> Column:
    return F.lit(to_date(day))


def between_days(col: str | Column, first: DateLike, last: DateLike) -> Column:
    """Inclusive day range on a date column, written so it reaches the Parquet scan."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= lit_date(first)) & (c <= lit_date(last))


def shift_days(day: DateLike, days: int) -> dt.date:
    return to_date(day) + dt.timedelta(days=days)
