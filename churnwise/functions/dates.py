"""Date arithmetic with the semantics the retention measures need.

Every job takes an ``as_of`` date that stands in for "today"; it is taken at
midnight and compared with timestamps without time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def as_of_timestamp(as_of: str | _dt.date) -> Column:
    """``as_of`` at midnight as a ``timestamp_ntz`` literal (constant-folded)."""
    text = as_of.isoformat() if isinstance(as_of, _dt.date) else str(as_of)
    return F.lit(f"{text[:10]} 00:00:00").cast("timestamp_ntz")


def as_of_date(as_of: str | _dt.date) -> Column:
    text = as_of.isoformat() if isinstance(as_of, _dt.date) else str(as_of)
    return F.lit(text[:10]).cast("date")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def floored_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` rounded down (so -6 hours is -1)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Completed anniversaries from ``start`` to ``end``; time of day counts."""
    return F.timestamp_diff("YEAR", start, end).cast("int")


def is_weekend(day: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(day) >= 5


def month_index(ts: Column | str) -> Column:
    """Months since year 0 of the calendar month that ``ts`` falls in."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_of(index: Column | str) -> Column:
    """First day of the month with this :func:`month_index`."""
    index = F.col(index) if isinstance(index, str) else index
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def next_month_start(ts: Column | str) -> Column:
    """:func:`month_index` of the first month whose start is at or after ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return month_index(ts) + (ts > F.date_trunc("month", ts)).cast("int")
