"""Commission periods from the cutoff calendar.

A calendar row says: arrivals up to ``arrival_cutoff`` and closings up to
``close_cutoff`` (both inclusive days) belong to ``period``.  A time belongs to
the smallest period label among all rows whose cutoff is on or after its date.

Spark would plan that rule as a non-equi (nested-loop) join.  Instead the
calendar, a small dimension, is turned into a day -> period table: one row per
calendar day between the first and last cutoff.  Facts join it on their date
through a broadcast hash join, so they are never shuffled and cannot fan out.
Days before the first cutoff are clamped up to it; days after the last have
no period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from periodclose.functions.time import as_timestamp, month_floor
from periodclose.operators.common import BROADCAST_MAX_ROWS


def current_period(cal: DataFrame, as_of) -> DataFrame:
    """The period being closed at ``as_of``: one row.

    ``next_close_cutoff`` is the smallest close cutoff on or after the date of
    ``as_of``; ``current_period`` is the first day of its month.  Both are null
    past the calendar's end.  The period label column is not read.
    """
    day = F.to_date(as_timestamp(as_of))
    nxt = cal.where(F.col("close_cutoff") >= day).agg(F.min("close_cutoff").alias("next_close_cutoff"))
    return nxt.select(month_floor("next_close_cutoff").alias("current_period"), "next_close_cutoff")


def current_period_value(cal: DataFrame, as_of) -> dt.date | None:
    """The current period as a Python date, so later filters on it are literals
    that reach the Parquet scan.  Runs one small job over the calendar."""
    return current_period(cal, as_of).first()["current_period"]


def _day_table(cal: DataFrame, cutoff: str, kind: str) -> DataFrame:
    """Day -> label rows covering every day from the first to the last cutoff.

    The label of a day is, by ``kind``, the smallest ``period`` of all rows whose
    cutoff is on or after the day (a running minimum from the last cutoff
    backwards), the nearest such ``cutoff``, or its ``month``.
    """
    cuts = (cal.where(F.col(cutoff).isNotNull())
            .groupBy(F.col(cutoff).alias("cutoff"))
            .agg(F.min("period").alias("label")))
    if kind == "period":
        # The calendar is a small fixed dimension: these windows see a few dozen rows.
        later = Window.orderBy(F.col("cutoff").desc()).rowsBetween(Window.unboundedPreceding, 0)
        cuts = cuts.withColumn("label", F.min("label").over(later))
    else:
        cuts = cuts.withColumn("label", month_floor("cutoff") if kind == "month" else F.col("cutoff"))
    prev = F.lag("cutoff").over(Window.orderBy("cutoff"))
    cuts = cuts.withColumn("first_day", F.coalesce(F.date_add(prev, 1), F.col("cutoff")))
    return cuts.select(F.explode(F.sequence("first_day", "cutoff")).alias("day"), "label")


def _cutoff_bounds(cal: DataFrame, *cutoffs: str) -> dict:
    """First and last date of each cutoff column, in one small job."""
    row = cal.agg(*[f(c) for c in cutoffs for f in (F.min, F.max)]).first()
    return {c: (row[2 * i], row[2 * i + 1]) for i, c in enumerate(cutoffs)}


def _assign(df: DataFrame, cal: DataFrame, ts: str, cutoff: str, out: str,
            kind: str, bounds: tuple | None = None) -> DataFrame:
    # The first and last cutoff come from one small job over the calendar:
    # the day table has one row per day between them, so its size is known
    # before it is built, and the first cutoff becomes a literal for the clamp.
    first_cutoff, last_cutoff = bounds or _cutoff_bounds(cal, cutoff)[cutoff]
    days = (_day_table(cal, cutoff, kind)
            .withColumnRenamed("day", f"_{out}_day")
            .withColumnRenamed("label", out))
    if first_cutoff is None:
        return df.withColumn(out, F.lit(None).cast("date"))
    if (last_cutoff - first_cutoff).days + 1 <= BROADCAST_MAX_ROWS:
        days = F.broadcast(days)
    day = F.to_date(F.col(ts))
    # greatest() skips nulls, so guard it: a null time must keep a null period.
    key = F.when(day.isNotNull(), F.greatest(day, F.lit(first_cutoff)))
    keyed = df.withColumn(f"_{out}_key", key)
    joined = keyed.join(days, keyed[f"_{out}_key"] == days[f"_{out}_day"], "left")
    return joined.drop(f"_{out}_key", f"_{out}_day")


def assign_arrival_period(df: DataFrame, cal: DataFrame, ts: str = "arrived_at",
                          out: str = "arrival_period") -> DataFrame:
    """Smallest period whose arrival cutoff is on or after the date of ``ts``."""
    return _assign(df, cal, ts, "arrival_cutoff", out, "period")


def assign_close_period(df: DataFrame, cal: DataFrame, ts: str = "closed_at",
                        out: str = "close_period") -> DataFrame:
    """Smallest period whose close cutoff is on or after the date of ``ts``."""
    return _assign(df, cal, ts, "close_cutoff", out, "period")


def assign_current_period(df: DataFrame, cal: DataFrame, ts: str,
                          out: str = "current_period") -> DataFrame:
    """current_period at each row's ``ts``, for many instants at once."""
    return _assign(df, cal, ts, "close_cutoff", out, "month")


def assign_next_cutoff(df: DataFrame, cal: DataFrame, ts: str, out: str = "next_close_cutoff") -> DataFrame:
    """The first close cutoff on or after the date of each row's ``ts``."""
    return _assign(df, cal, ts, "close_cutoff", out, "cutoff")


def register_period_functions(spark, cal: DataFrame) -> None:
    """Make ``arrival_period_of(ts)`` and ``close_period_of(ts)`` callable from SQL.

    Each is a temporary SQL function over a temporary day -> period view
    (``arrival_period_days``, ``close_period_days``).  The lookup is an
    equality on the day, so Spark plans a call as a hash join against the
    view (broadcast, its size known from the calendar) rather than comparing
    every time with every cutoff.  Re-registering replaces both.
    """
    bounds = _cutoff_bounds(cal, "arrival_cutoff", "close_cutoff")
    for cutoff, kind in (("arrival_cutoff", "arrival"), ("close_cutoff", "close")):
        first_cutoff, last_cutoff = bounds[cutoff]
        days = _day_table(cal, cutoff, "period")
        if first_cutoff is not None and (last_cutoff - first_cutoff).days + 1 <= BROADCAST_MAX_ROWS:
            days = F.broadcast(days)
        days.createOrReplaceTempView(f"{kind}_period_days")
        # A null time has no period; other days before the first cutoff take its period.
        clamp = "NULL" if first_cutoff is None else f"greatest(to_date(ts), DATE'{first_cutoff}')"
        spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {kind}_period_of(ts TIMESTAMP_NTZ)
            RETURNS DATE
            RETURN (SELECT max(label) FROM {kind}_period_days
                    WHERE day = CASE WHEN ts IS NOT NULL THEN {clamp} END)""")


def proposal_periods(proposals: DataFrame, cal: DataFrame) -> DataFrame:
    """Arrival and close period of each distinct (proposal_id, arrived_at, closed_at)."""
    keys = proposals.select("proposal_id", "arrived_at", "closed_at").distinct()
    return with_periods(keys, cal)


def with_periods(df: DataFrame, cal: DataFrame) -> DataFrame:
    """Add arrival_period and close_period to proposal rows."""
    bounds = _cutoff_bounds(cal, "arrival_cutoff", "close_cutoff")
    df = _assign(df, cal, "arrived_at", "arrival_cutoff", "arrival_period", "period",
                 bounds["arrival_cutoff"])
    return _assign(df, cal, "closed_at", "close_cutoff", "close_period", "period", bounds["close_cutoff"])


def lookback_start(cur: dt.date | None, months: int) -> dt.datetime | None:
    """Midnight of ``cur`` shifted back ``months`` calendar months."""
    if cur is None:
        return None
    y, m = divmod(cur.year * 12 + (cur.month - 1) - months, 12)
    return dt.datetime(y, m + 1, 1)


def cur_literal(cur: dt.date | None) -> Column:
    return F.lit(cur).cast("date")
