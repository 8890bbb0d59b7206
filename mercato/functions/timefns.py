"""Date and time helpers for timestamps without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (folded to a constant, so filters on it reach the scan)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    """A DATE literal."""
    return F.lit(str(value)).cast("date")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``, ignoring time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", ts_literal(EPOCH), _col(ts))


def from_epoch_micros(micros: str | Column) -> Column:
    """The timestamp without time zone that is ``micros`` after the epoch."""
    return F.timestamp_add("MICROSECOND", _col(micros), ts_literal(EPOCH))


def in_year(ts: str | Column, year: int) -> Column:
    """``ts`` lies in calendar ``year``, written as a half-open range so it prunes row groups."""
    c = _col(ts)
    return (c >= ts_literal(f"{year}-01-01 00:00:00")) & (c < ts_literal(f"{year + 1}-01-01 00:00:00"))


def in_years(ts: str | Column, first: int, last: int) -> Column:
    """``ts`` lies in the calendar years ``first`` to ``last``, both included."""
    c = _col(ts)
    return (c >= ts_literal(f"{first}-01-01 00:00:00")) & (c < ts_literal(f"{last + 1}-01-01 00:00:00"))


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: str | Column) -> Column:
    """The first day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_starts(first: str, last: str) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` ('yyyy-MM'), both included."""
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
