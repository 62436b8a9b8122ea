"""Null-aware arithmetic: divisor guards and exact means of decimal columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor1(x: Column | str) -> Column:
    """``x`` bounded below by 1; null stays null (unlike ``greatest``)."""
    x = _col(x)
    return F.when(x < 1, F.lit(1)).otherwise(x)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, 0 when the divisor is 0 (metric convention)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def exact_mean(x: Column | str) -> Column:
    """Mean of a decimal column: exact decimal sum over the non-null count.

    ``avg`` on ``decimal(10,2)`` rounds to six places before any later
    arithmetic; summing exactly and dividing once keeps full double precision.
    """
    x = _col(x)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))
