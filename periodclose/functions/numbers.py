"""Numeric aggregates and ratios."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strict_mean(c) -> Column:
    """Mean that is null when any input is null, as R's mean() without na.rm."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def percent(part, whole, digits: int = 2) -> Column:
    """100 * part / whole, rounded half to even; null when whole is 0 or null.

    Dividing last keeps ties such as 14.375 exact."""
    return F.bround(F.try_divide(_col(part) * 100, _col(whole)), digits)
