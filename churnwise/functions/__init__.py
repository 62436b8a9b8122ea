"""Column expressions shared by the jobs: dates, safe arithmetic and bands."""

from churnwise.functions.dates import (
    as_of_timestamp,
    completed_years,
    floored_days,
    is_weekend,
    whole_days,
)
from churnwise.functions.arith import exact_mean, floor1, ratio_or_zero, safe_ratio

__all__ = [
    "as_of_timestamp",
    "completed_years",
    "exact_mean",
    "floor1",
    "floored_days",
    "is_weekend",
    "ratio_or_zero",
    "safe_ratio",
    "whole_days",
]
