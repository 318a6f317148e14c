"""Analyses of the closing beyond the dashboard: arrivals, ageing, quantiles,
premium coverage and lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from periodclose import config
from periodclose.functions.text import ascii_fold
from periodclose.functions.time import as_timestamp, elapsed_days
from periodclose.operators.common import unbroadcast
from periodclose.operators.periods import assign_arrival_period, with_periods

# Relative rank accuracy of the approximate percentiles: 1 / 10,000 of the rows.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def period_arrivals(proposals: DataFrame, cal: DataFrame) -> DataFrame:
    """Per (arrival period, folded product group): arrived, processed, open and
    closed within the arrival period."""
    rows = with_periods(proposals.distinct(), cal).where(F.col("arrival_period").isNotNull())
    rows = rows.withColumns({"product_group": ascii_fold("product_group"),
                             "status_group": ascii_fold("status_group")})
    count_if = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return rows.groupBy("arrival_period", "product_group").agg(
        F.count(F.lit(1)).alias("arrived"),
        count_if(F.col("status_group") == config.PROCESSED).alias("processed"),
        count_if(F.col("closed_at").isNull()).alias("open"),
        count_if(F.col("close_period") == F.col("arrival_period")).alias("closed_in_period"))


def backlog_aging(snapshot: DataFrame, as_of) -> DataFrame:
    """Open snapshot rows by status group and age band in days since arrival."""
    pending = snapshot.where(F.coalesce(F.col("status_group") != config.PROCESSED, F.lit(True)))
    age = F.datediff(F.to_date(as_timestamp(as_of)), F.to_date("arrived_at"))
    band = (F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 60, "31-60")
            .otherwise("61+"))
    return pending.withColumn("age_band", band).groupBy("status_group", "age_band").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("oldest_arrival"))


def turnaround_quantiles(snapshot: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of turnaround per product group and channel."""
    q = F.percentile_approx("turnaround_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    out = snapshot.groupBy("product_group", "channel").agg(
        F.count("turnaround_days").alias("n_values"), q.alias("_q"))
    return out.select("product_group", "channel", "n_values",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def earliest_arrival(proposals: DataFrame) -> DataFrame:
    """Each proposal's earliest non-null arrival time."""
    return (proposals.where(F.col("arrived_at").isNotNull())
            .groupBy("proposal_id").agg(F.min("arrived_at").alias("arrived_at")))


def premium_coverage(cohort: DataFrame, first_premium: DataFrame, proposals: DataFrame,
                     cal: DataFrame) -> DataFrame:
    """Share of cohort proposals with a booked first premium, by product group and arrival period."""
    arrival = assign_arrival_period(earliest_arrival(proposals), cal).select(
        "proposal_id", "arrival_period")
    booked = (first_premium.where(F.col("booked_at").isNotNull())
              .select("proposal_id").distinct().withColumn("_booked", F.lit(1)))
    rows = cohort.join(unbroadcast(arrival), "proposal_id", "left").join(unbroadcast(booked), "proposal_id", "left")
    # One row per (group, proposal) first, so a large group spreads over many tasks.
    per = rows.groupBy("product_group", "arrival_period", "proposal_id").agg(
        F.max(F.coalesce("_booked", F.lit(0))).alias("_booked"))
    out = per.groupBy("product_group", "arrival_period").agg(
        F.count(F.lit(1)).alias("proposals"), F.sum("_booked").cast("bigint").alias("booked"))
    return out.withColumn("share", F.col("booked") / F.col("proposals"))


def premium_lags(first_premium_by_route: DataFrame, proposals: DataFrame) -> DataFrame:
    """(route, lag_days) of booked first premiums after the proposal's earliest arrival."""
    rows = (first_premium_by_route.where(F.col("booked_at").isNotNull())
            .join(unbroadcast(earliest_arrival(proposals)), "proposal_id"))
    return rows.select("route", elapsed_days("arrived_at", "booked_at").alias("lag_days"))


def premium_lag_by_route(lags: DataFrame) -> DataFrame:
    return lags.groupBy("route").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lag_days").alias("mean_lag"),
        F.min("lag_days").alias("min_lag"), F.max("lag_days").alias("max_lag"),
        F.sum(F.when(F.col("lag_days") < 0, 1).otherwise(0)).cast("bigint").alias("early"))


def premium_lag_quantiles(lags: DataFrame) -> DataFrame:
    q = F.percentile_approx("lag_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    out = lags.groupBy("route").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("route", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def paying_contracts_approx(ledger: DataFrame) -> DataFrame:
    """Per payment month: exact distinct ledger entries, approximate distinct contracts.

    Entries are counted in two levels (distinct (month, ledger_id), then per
    month) so a busy month is spread over many tasks; contracts use a
    HyperLogLog++ sketch merged across tasks.
    """
    rows = ledger.select(F.trunc(F.to_date("paid_at"), "month").alias("month"),
                         "ledger_id", "contract_id")
    entries = (rows.select("month", "ledger_id").distinct()
               .groupBy("month").agg(F.count(F.lit(1)).alias("entries")))
    contracts = rows.groupBy("month").agg(
        F.approx_count_distinct("contract_id", DISTINCT_RSD).alias("contracts"))
    return entries.join(contracts, "month")


def closed_without_premium(snapshot: DataFrame) -> DataFrame:
    """Processed snapshot proposals with no booked first premium."""
    rows = snapshot.where((F.col("status_group") == config.PROCESSED) & F.col("booked_at").isNull())
    return rows.select("proposal_id", "product_group", "channel", "status", "closed_at",
                       "paid_at").distinct()
