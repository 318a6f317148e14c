"""Figures of the period being closed: expected closings and the commission basis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from periodclose import config
from periodclose.functions.text import ascii_fold, channel_category
from periodclose.functions.time import as_timestamp, month_floor
from periodclose.operators.common import unbroadcast
from periodclose.operators.periods import (
    assign_arrival_period, assign_next_cutoff, current_period, lookback_start, proposal_periods,
)
from periodclose.operators.proposals import normalize_proposals


def closing_forecast(proposals: DataFrame, cal: DataFrame, as_of: dt.datetime,
                     months: int = config.SNAPSHOT_LOOKBACK_MONTHS) -> DataFrame:
    """How many open proposals of the current period will close by its cutoff.

    Per product group, the share of proposals still open after d days is
    estimated from all proposals so far, open ones included up to their present
    age (the product-limit estimate).  Proposals are first counted by product
    group and age in days; everything after works on those few rows.
    """
    now = as_timestamp(as_of)
    period = current_period(cal, as_of).first()
    cur, cutoff = period["current_period"], period["next_close_cutoff"]
    rows = assign_arrival_period(normalize_proposals(proposals).where(F.col("arrived_at") <= now), cal)
    closed = F.coalesce(F.col("closed_at") <= now, F.lit(False))
    in_backlog = F.lit(False) if cur is None else F.coalesce(
        ~closed & (F.col("arrived_at") >= as_timestamp(lookback_start(cur, months)))
        & (F.col("arrival_period") <= F.lit(cur)), F.lit(False))
    ages = (rows.select("product_group", closed.alias("closed"), in_backlog.alias("in_backlog"),
                        F.datediff(F.when(closed, F.col("closed_at")).otherwise(now), "arrived_at").alias("age"))
            .where("age >= 0").groupBy("product_group", "age")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("closed"),
                 F.count_if("in_backlog").alias("backlog")))
    by_age = Window.partitionBy("product_group").orderBy("age")
    at_least = F.sum("n").over(by_age.rangeBetween(0, Window.unboundedFollowing))
    stays_open = ages.withColumn("stay", 1 - F.col("closed") / at_least)
    # The product over the ages from a+1 to a+h, as a sum of logarithms from a to a+h
    # less that of a itself: where age a has backlog, its own factor is above 0.
    days_left = 0 if cutoff is None else (cutoff - as_of.date()).days
    until_cutoff = by_age.rangeBetween(0, days_left)
    log = F.when(F.col("stay") > 0, F.log("stay"))
    still_open = F.when(F.min("stay").over(until_cutoff) > 0, F.exp(F.sum(log).over(until_cutoff) - log)) \
        .otherwise(0.0)
    return (stays_open.withColumn("chance", 1 - still_open).where("backlog > 0").groupBy("product_group")
            .agg(F.sum("backlog").alias("backlog"), F.sum(F.col("backlog") * F.col("chance")).alias("expected_closed")))


def closing_pace(proposals: DataFrame, cal: DataFrame, start: dt.date, end: dt.date,
                 months: int = config.SNAPSHOT_LOOKBACK_MONTHS) -> DataFrame:
    """The finished rate of every day from ``start`` to ``end``, beside the mean rate of
    earlier periods at the same distance from the cutoff.

    A proposal belongs to the closing of a few periods only.  It is counted in each on
    the day it arrives and the day it is processed; running totals over the days of a
    period give all its daily figures without meeting days and proposals.
    """
    days = proposals.sparkSession.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    days = assign_next_cutoff(days, cal, "day").where("next_close_cutoff IS NOT NULL") \
        .withColumn("period", month_floor("next_close_cutoff"))
    first, last = days.agg(F.min("period"), F.max("period")).first()
    rows = proposal_periods(proposals, cal).where(F.col("arrival_period").isNotNull())
    until = F.least("close_period", F.add_months(month_floor("arrived_at"), months), F.lit(last).cast("date"))
    since = F.greatest(month_floor("arrival_period"), F.lit(first).cast("date"))
    rows = rows.where(since <= until).withColumn("period", F.explode(F.sequence(since, until, F.expr("INTERVAL 1 MONTH")))) \
        .where(F.col("period") >= F.col("arrival_period"))
    arrived, closed = F.to_date("arrived_at"), F.to_date("closed_at")
    event = lambda day, counts: F.struct(day.alias("day"), F.lit(counts).alias("counted"), F.lit(1 - counts).alias("finished"))
    events = rows.select("period", F.inline(F.array(event(arrived, 1), event(F.when(closed.isNotNull(), F.greatest(arrived, closed)), 0)))) \
        .where("day IS NOT NULL").groupBy("period", "day").agg(F.sum("counted").alias("counted"), F.sum("finished").alias("finished"))
    so_far = Window.partitionBy("period").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    left = F.datediff("next_close_cutoff", "day").cast("int").alias("days_left")
    totals = events.unionByName(days.select("day", "period", left), allowMissingColumns=True).select(
        "day", "period", "days_left", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(n)
                                        for c, n in (("counted", "volume"), ("finished", "processed"))])
    rates = totals.where("days_left IS NOT NULL AND volume > 0").withColumn("finished_rate", 100 * F.col("processed") / F.col("volume"))
    earlier = Window.partitionBy("days_left").orderBy(F.unix_date("period")).rangeBetween(Window.unboundedPreceding, -1)
    return rates.withColumn("earlier_rate", F.avg("finished_rate").over(earlier))


def commission_basis(members: DataFrame, first_premium: DataFrame) -> DataFrame:
    """Per sales code: its proposals in the closing, processed, processed and paid, pending.

    ``members`` are the proposal rows of the closing.  Rows are reduced to one per
    code and proposal before the counts, so a large code is spread over many tasks
    and several premium rows of a proposal raise no count.
    """
    done = F.coalesce(ascii_fold("status_group") == config.PROCESSED, F.lit(False))
    per_proposal = members.groupBy("channel_code", "proposal_id").agg(
        F.max(done).alias("processed"), F.max(~done).alias("pending"))
    paid = first_premium.where(F.col("booked_at").isNotNull()).select("proposal_id").distinct() \
        .withColumn("paid", F.lit(True))
    return (per_proposal.join(unbroadcast(paid), "proposal_id", "left").groupBy("channel_code")
            .agg(F.count(F.lit(1)).alias("proposals"), F.count_if("processed").alias("processed"),
                 F.count_if(F.col("processed") & F.col("paid")).alias("processed_paid"),
                 F.count_if("pending").alias("pending"))
            .select("channel_code", channel_category("channel_code").alias("channel"),
                    "proposals", "processed", "processed_paid", "pending"))
