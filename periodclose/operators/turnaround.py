"""Turnaround of proposals in working days, for sources that do not deliver it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, functions as F

from periodclose.functions.time import as_timestamp

_A_MONDAY = dt.date(1970, 1, 5)


def _working_days_until(day: Column, holidays: Iterable[dt.date]) -> Column:
    """Running total of working days up to and including ``day``, from a fixed Monday.

    A full week has five; the list of holidays is short, so counting those that fell on
    a weekday by then needs no join."""
    days = F.datediff(day, F.lit(_A_MONDAY))
    weekdays = F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))
    off = sorted({h for h in holidays if h.isoweekday() <= 5})
    return weekdays - F.size(F.filter(F.array(*map(F.lit, off)), lambda h: h <= day)) if off else weekdays


def working_days_between(start: Column, end: Column, holidays: Iterable[dt.date] = ()) -> Column:
    """Mondays to Fridays, less holidays, after the date of ``start`` up to and including that
    of ``end``; negative when ``end`` is the earlier date, null when either is null."""
    holidays = list(holidays)
    total = lambda time: _working_days_until(F.to_date(time), holidays)
    return (total(end) - total(start)).cast("long")


def turnaround_column(as_of, formula: Callable[[Column, Column], Column] | None = None,
                      holidays: Iterable[dt.date] = ()) -> Column:
    """Turnaround from arrival to closing, or to ``as_of`` while a proposal is open.

    ``formula`` takes the two times and replaces the count of working days."""
    start, end = F.col("arrived_at"), F.coalesce(F.col("closed_at"), as_timestamp(as_of))
    return working_days_between(start, end, holidays) if formula is None else formula(start, end)


def working_day_turnaround(proposals: DataFrame, as_of, **settings) -> DataFrame:
    """Working days of each distinct (proposal_id, arrived_at, closed_at)."""
    return proposals.select("proposal_id", "arrived_at", "closed_at").distinct() \
        .withColumn("working_days", turnaround_column(as_of, **settings))


def attach_turnaround(proposals: DataFrame, as_of, **settings) -> DataFrame:
    """Proposal rows whose ``turnaround_days`` is computed, ready for the snapshot jobs."""
    return proposals.withColumn("turnaround_days", turnaround_column(as_of, **settings).cast("double"))
