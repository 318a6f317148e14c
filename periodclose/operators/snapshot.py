"""The hourly period snapshot and its rollup to the history keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from periodclose import config, schemas
from periodclose.functions.numbers import strict_mean
from periodclose.functions.text import ascii_fold, channel_category
from periodclose.functions.time import as_timestamp, snapshot_hour
from periodclose.operators.common import unbroadcast
from periodclose.operators.periods import with_periods
from periodclose.operators.proposals import in_closing_scope, snapshot_lookback
from periodclose.sources.storage import materialize

PREMIUM_DATES = ("paid_at", "received_at", "booked_at")


def snapshot_members(proposals: DataFrame, cal: DataFrame, cur: dt.date | None,
                     months: int = config.SNAPSHOT_LOOKBACK_MONTHS) -> DataFrame:
    """Distinct proposal rows of the lookback that belong to the closing of ``cur``."""
    rows = snapshot_lookback(proposals, cur, months)
    if cur is None:
        return rows.withColumns({"arrival_period": F.lit(None).cast("date"),
                                 "close_period": F.lit(None).cast("date")})
    return in_closing_scope(with_periods(rows, cal), cur)


def attach_first_premium(rows: DataFrame, first_premium: DataFrame) -> DataFrame:
    """Left join by proposal: unpaid proposals keep null dates, several first
    premium rows give one row each."""
    fp = first_premium.select("proposal_id", *PREMIUM_DATES)
    return rows.join(unbroadcast(fp), "proposal_id", "left")


def _state_columns(snapshot_ts: Column) -> list[Column]:
    """Time, proposal, folded labels and channel category, from member rows."""
    return [snapshot_ts.alias("snapshot_ts"), F.col("proposal_id"),
            ascii_fold("product_group").alias("product_group"),
            channel_category("channel_code").alias("channel"),
            ascii_fold("status_group").alias("status_group"),
            ascii_fold("status").alias("status")]


def proposal_states(members: DataFrame, as_of) -> DataFrame:
    """The snapshot without its dates, identical rows once; needs no premium ledger."""
    return members.select(*_state_columns(snapshot_hour(as_timestamp(as_of)))).distinct()


def snapshot_columns(rows: DataFrame, snapshot_ts) -> DataFrame:
    """The 14 snapshot columns from member rows with periods and premium dates."""
    return rows.select(
        *_state_columns(snapshot_ts), "turnaround_days", "arrived_at", "closed_at", "arrival_period", "close_period",
        *PREMIUM_DATES)


def period_snapshot(proposals: DataFrame, cal: DataFrame, first_premium: DataFrame,
                    cur: dt.date | None, as_of) -> DataFrame:
    """Every proposal of the closing of ``cur`` at ``as_of``, stamped with the hour."""
    rows = attach_first_premium(snapshot_members(proposals, cal, cur), first_premium)
    return snapshot_columns(rows, snapshot_hour(as_timestamp(as_of)))


def _age(latest_close) -> Column:
    return F.when(F.col("arrival_period") < latest_close, F.lit(config.EARLIER)) \
        .otherwise(F.lit(config.CURRENT))


def add_arrival_age(snapshot: DataFrame, latest_close: Column | None = None) -> DataFrame:
    """'Korabbi' when the arrival period is before the snapshot's greatest close
    period, else 'Aktualis' (also when nothing in the snapshot has closed).

    A period snapshot holds one snapshot time, so the greatest close period is
    a scalar subquery, evaluated once; the snapshot's rows never meet in one
    task.  ``latest_close`` may give that subquery over a cheaper input with
    the same close periods, such as the members before premiums are joined.
    """
    if latest_close is None:
        latest_close = snapshot.agg(F.max("close_period")).scalar()
    return snapshot.withColumn("arrival_age", _age(latest_close))


def add_premium_flag(snapshot: DataFrame) -> DataFrame:
    """'I' when a booking date exists, else 'N'; the other two dates are ignored."""
    flag = F.when(F.col("booked_at").isNotNull(), F.lit(config.PREMIUM_YES)) \
        .otherwise(F.lit(config.PREMIUM_NO))
    return snapshot.withColumn("premium_flag", flag)


def snapshot_rollup(snapshot: DataFrame) -> DataFrame:
    """Count and strict mean turnaround by the nine history keys; nulls are groups.

    Arrival age depends only on the arrival period and the snapshot's greatest
    close period, both rollup keys.  So the grouped rows are stored once, the
    greatest close period is a plain aggregate over them, and the age is added
    by a join with its one row per snapshot: no task holds a whole rollup.
    """
    keys = [k for k in schemas.HISTORY_KEYS if k != "arrival_age"]
    rolled = materialize(add_premium_flag(snapshot).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), strict_mean("turnaround_days").alias("avg_turnaround")))
    return age_rollup(rolled)


def age_rollup(rolled: DataFrame) -> DataFrame:
    """Rollup rows with their arrival age, in the columns of the history."""
    latest = rolled.groupBy("snapshot_ts").agg(F.max("close_period").alias("latest_close"))
    return rolled.join(latest, "snapshot_ts").withColumn("arrival_age", _age(F.col("latest_close"))) \
        .select(*schemas.HISTORY_COLUMNS)


def order_by_arrival(snapshot: DataFrame) -> DataFrame:
    """Export order of the snapshot: by arrival, ties broken by proposal."""
    return snapshot.orderBy("arrived_at", "proposal_id")
