"""Figures of the closing dashboard, computed from the clean history.

The current slice is ``slice_history`` over ``latest_snapshot``.  Every figure
is a small aggregate; the history keeps one row per group and snapshot, so the
inputs are already pre-aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from periodclose import config
from periodclose.functions.numbers import percent
from periodclose.functions.time import elapsed_hours
from periodclose.operators.history import latest_snapshot, slice_history, snapshot_periods


def _done():
    return F.col("status_group") == config.PROCESSED


def current_slice(history: DataFrame, products=None, channels=None) -> DataFrame:
    return slice_history(latest_snapshot(history), products, channels)


def total_volume(current: DataFrame) -> DataFrame:
    """Sum of n; 0 for an empty slice."""
    return current.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("volume"))


def finished_rate(current: DataFrame) -> DataFrame:
    """Processed share of n in percent, two decimals, ties to even; null when empty."""
    processed = F.sum(F.when(_done(), F.col("n")).otherwise(0))
    return current.agg(percent(processed, F.sum("n")).alias("rate"))


def last_refresh(current: DataFrame) -> DataFrame:
    return current.agg(F.max("snapshot_ts").alias("refreshed_at"))


def status_breakdown(current: DataFrame) -> DataFrame:
    return current.groupBy("status_group").agg(F.sum("n").cast("bigint").alias("n"))


def pending_breakdown(current: DataFrame) -> DataFrame:
    pending = current.where(~_done() | F.col("status_group").isNull())
    return pending.groupBy("status_group", "status").agg(F.sum("n").cast("bigint").alias("n"))


def volume_series(sliced: DataFrame) -> DataFrame:
    return sliced.groupBy("snapshot_ts").agg(F.sum("n").cast("bigint").alias("volume"))


def status_shift(history: DataFrame, products=None, channels=None) -> DataFrame:
    """Volume per status group and status at the latest snapshot and at the one
    before it, and the change between them: where the backlog moved in the last
    hour.  Both times are found on the whole history before the selection, as
    for the current slice; a status present in only one of them counts 0 in the
    other.  No rows when the history holds fewer than two snapshots.
    """
    ts = F.col("snapshot_ts")
    latest = history.agg(F.max("snapshot_ts")).scalar()
    previous = history.where(ts < latest).agg(F.max("snapshot_ts")).scalar()
    both = history.where(previous.isNotNull() & ts.isin(latest, previous))
    pair = slice_history(both, products, channels)
    n_at = lambda t: F.coalesce(F.sum(F.when(ts == t, F.col("n"))), F.lit(0)).cast("bigint")
    out = pair.groupBy("status_group", "status").agg(
        n_at(previous).alias("n_previous"), n_at(latest).alias("n_latest"))
    return out.select(latest.alias("snapshot_ts"), previous.alias("previous_ts"), "status_group",
                      "status", "n_previous", "n_latest",
                      (F.col("n_latest") - F.col("n_previous")).alias("change"))


def backlog_series(sliced: DataFrame) -> DataFrame:
    """Per snapshot: backlog (n not yet processed) and volume (all n)."""
    return sliced.groupBy("snapshot_ts").agg(
        F.sum(F.when(~_done(), F.col("n")).otherwise(0)).cast("bigint").alias("backlog"),
        F.sum("n").cast("bigint").alias("volume"))


def burn_rate(sliced: DataFrame) -> DataFrame:
    """Share of each snapshot still to burn; fully processed snapshots have no row."""
    s = backlog_series(sliced)
    return (s.where(F.col("backlog") > 0)
            .select("snapshot_ts", "backlog", F.col("volume").alias("total"),
                    (F.col("backlog") / F.col("volume")).alias("to_burn_rate")))


def slice_kpis(history: DataFrame) -> DataFrame:
    """Volume, processed and finished rate of every (product group, channel) at once."""
    cur = latest_snapshot(history).where(F.col("status_group").isNotNull()
                                         & F.col("product_group").isNotNull())
    processed = F.sum(F.when(_done(), F.col("n")).otherwise(0)).cast("bigint")
    out = cur.groupBy("product_group", "channel").agg(
        F.sum("n").cast("bigint").alias("volume"), processed.alias("processed"))
    return out.withColumn("finished_rate", percent("processed", "volume"))


@dataclass(frozen=True)
class ClosingReport:
    """Dashboard data of one product and channel selection."""

    total_volume: DataFrame
    finished_rate: DataFrame
    last_refresh: DataFrame
    status_breakdown: DataFrame
    pending_breakdown: DataFrame
    volume_series: DataFrame
    burn_rate: DataFrame

    def as_rows(self) -> DataFrame:
        """All seven figures in one long table: (metric, snapshot_ts,
        status_group, status, value)."""
        def shape(df, metric, value, ts=None, sg=None, st=None):
            null_s, null_t = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
            return df.select(F.lit(metric).alias("metric"),
                             (F.col(ts) if ts else null_t).alias("snapshot_ts"),
                             (F.col(sg) if sg else null_s).alias("status_group"),
                             (F.col(st) if st else null_s).alias("status"),
                             value.cast("double").alias("value"))
        parts = [
            shape(self.total_volume, "total_volume", F.col("volume")),
            shape(self.finished_rate, "finished_rate", F.col("rate")),
            shape(self.last_refresh, "last_refresh", F.lit(None), ts="refreshed_at"),
            shape(self.status_breakdown, "status_breakdown", F.col("n"), sg="status_group"),
            shape(self.pending_breakdown, "pending_breakdown", F.col("n"), sg="status_group",
                  st="status"),
            shape(self.volume_series, "volume_series", F.col("volume"), ts="snapshot_ts"),
            shape(self.burn_rate, "burn_rate", F.col("to_burn_rate"), ts="snapshot_ts"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def closing_report(history: DataFrame, products=None, channels=None) -> ClosingReport:
    """The seven dashboard figures for one selection; the slices are shared."""
    sliced = slice_history(history, products, channels)
    current = current_slice(history, products, channels)
    return ClosingReport(
        total_volume=total_volume(current), finished_rate=finished_rate(current),
        last_refresh=last_refresh(current), status_breakdown=status_breakdown(current),
        pending_breakdown=pending_breakdown(current), volume_series=volume_series(sliced),
        burn_rate=burn_rate(sliced))


def burn_down_velocity(sliced: DataFrame) -> DataFrame:
    """Backlog change between consecutive snapshots of the slice.

    The window runs over the per-snapshot series (one row per snapshot, about
    eleven a working day), not over history rows.
    """
    s = backlog_series(sliced)
    w = Window.orderBy("snapshot_ts")
    prev_ts, prev_backlog = F.lag("snapshot_ts").over(w), F.lag("backlog").over(w)
    return s.select(
        "snapshot_ts", "backlog", "volume", prev_ts.alias("prev_snapshot_ts"),
        (F.col("backlog") - prev_backlog).cast("bigint").alias("backlog_change"),
        elapsed_hours(prev_ts, F.col("snapshot_ts")).alias("hours"))


def daily_progress(sliced: DataFrame) -> DataFrame:
    """Per calendar day: snapshots, backlog at the first and last one, and the difference."""
    s = backlog_series(sliced).withColumn("day", F.to_date("snapshot_ts"))
    out = s.groupBy("day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("backlog", "snapshot_ts").alias("first_backlog"),
        F.max_by("backlog", "snapshot_ts").alias("last_backlog"))
    return out.withColumn("burned", (F.col("first_backlog") - F.col("last_backlog")).cast("bigint"))


def backlog_burn_forecast(history: DataFrame, cal: DataFrame) -> DataFrame:
    """Least-squares line through the current period's backlog; hours until zero.

    The current period is that of the newest snapshot; points are the
    snapshots of the same period, x in hours since the first of them.
    """
    series = backlog_series(slice_history(history))
    stamps = snapshot_periods(history, cal)
    newest = history.agg(F.max("snapshot_ts")).scalar()
    target = stamps.where(F.col("snapshot_ts") == newest).select("period")
    period = target.agg(F.max("period")).scalar()
    # Every snapshot of the period is a point; one with no sliced row has backlog 0.
    in_period = stamps.where(F.col("period") == period)
    points = (in_period.join(series, "snapshot_ts", "left")
              .select("snapshot_ts", F.coalesce("backlog", F.lit(0)).alias("y")))
    first = points.agg(F.min("snapshot_ts")).scalar()
    xy = points.withColumn("x", elapsed_hours(first, F.col("snapshot_ts")))
    fit = xy.agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("x").alias("_nx"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"))
    enough = F.col("_nx") >= 2
    slope = F.when(enough, F.col("slope"))
    intercept = F.when(enough, F.col("intercept"))
    return fit.select(
        period.alias("period"), F.col("points").cast("bigint").alias("points"),
        intercept.alias("intercept"), slope.alias("slope"),
        F.when(slope < 0, -intercept / slope).alias("zero_after_hours"))


def period_close_summary(history: DataFrame, cal: DataFrame) -> DataFrame:
    """Per closing period: its snapshots and where the closing stood at the last one."""
    stamps = snapshot_periods(history, cal).where(F.col("period").isNotNull())
    per_period = stamps.groupBy("period").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("snapshot_ts").alias("first_snapshot"),
        F.max("snapshot_ts").alias("last_snapshot"))
    sliced = slice_history(history)
    at_ts = sliced.groupBy("snapshot_ts").agg(
        F.sum("n").cast("bigint").alias("volume"),
        F.sum(F.when(_done(), F.col("n")).otherwise(0)).cast("bigint").alias("processed"))
    out = per_period.join(at_ts, per_period["last_snapshot"] == at_ts["snapshot_ts"], "left")
    return out.select(
        "period", "snapshots", "first_snapshot", "last_snapshot",
        F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
        percent(F.col("processed"), F.col("volume")).alias("finished_rate"))
