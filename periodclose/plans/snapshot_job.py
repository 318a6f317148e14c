"""The hourly snapshot job and the history backfill.

The history is one table with a partition per snapshot.  A run joins the stored
rows of the other hours with its own and publishes both as a new version, so a
stopped run changes nothing and two runs in one hour leave one copy.  The rollup
is small; the snapshots per proposal are not, so they are kept in one such
table per month, and an hourly run writes a month at most.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F, types as T

from periodclose import config, schemas
from periodclose.functions.time import as_timestamp, in_run_window, snapshot_hour
from periodclose.operators.common import BROADCAST_MAX_ROWS
from periodclose.operators.history import history_write_mode
from periodclose.operators.periods import assign_current_period, current_period_value
from periodclose.operators.premiums import first_premium
from periodclose.operators.snapshot import (
    order_by_arrival, period_snapshot, proposal_states, snapshot_members, snapshot_rollup,
)
from periodclose.plans.first_premium import published
from periodclose.sources import storage
from periodclose.sources.tables import Sources

PARTITION = ("snapshot_ts",)


def in_business_hours(as_of: dt.datetime) -> bool:
    return (as_of.isoweekday() in config.RUN_DAYS
            and config.RUN_FIRST_HOUR <= as_of.hour <= config.RUN_LAST_HOUR)


def snapshot_at(src: Sources, as_of, first_premium_root: str | None = None) -> DataFrame:
    """The period snapshot at ``as_of``.

    With ``first_premium_root`` the snapshot joins the table the daily premium
    job published there, as the hourly run should: the ledgers, the largest
    sources, are then read once a day instead of every hour.  Without it (or
    before the first publication) first premiums are computed in the same
    plan from the sources.
    """
    cur = current_period_value(src.calendar, as_of)
    return period_snapshot(src.proposals, src.calendar, premiums_at(src, cur, first_premium_root), cur, as_of)


def premiums_at(src: Sources, cur: dt.date | None, first_premium_root: str | None = None) -> DataFrame:
    """First premiums as published under ``first_premium_root``, else from the sources."""
    if first_premium_root is not None:
        stored = storage.read_current(src.proposals.sparkSession, first_premium_root,
                                      schemas.FIRST_PREMIUM_STORED)
        if stored is not None:
            return published(stored)
    return first_premium(src.proposals, src.proposal_contracts, src.nonlife_ledger,
                         src.life_allocations, src.life_receipts, cur)[0]


def rollup_at(src: Sources, as_of, first_premium_root: str | None = None) -> DataFrame:
    return snapshot_rollup(snapshot_at(src, as_of, first_premium_root))


def read_history(spark, history_root: str, schema: T.StructType = schemas.HISTORY) -> DataFrame | None:
    """The stored snapshots, columns in the order of ``schema``; None if there are none."""
    stored = storage.read_current(spark, history_root, schema)
    return None if stored is None else stored.select(*schema.names)


def start_history(df: DataFrame, history_root: str, schema: T.StructType = schemas.HISTORY) -> str:
    """Publish a history holding only ``df``; tasks write few files per snapshot."""
    rows = df.select(*schema.names).hint("rebalance", F.col("snapshot_ts"))
    return storage.write_version(rows, history_root, partition_by=PARTITION)


def replace_snapshots(rows: DataFrame, times: DataFrame, history_root: str,
                      schema: T.StructType = schemas.HISTORY) -> str:
    """Publish the history with ``rows`` as the whole content of the snapshots in ``times``."""
    stored = read_history(rows.sparkSession, history_root, schema)
    if stored is not None:
        rows = stored.join(times.select("snapshot_ts"), "snapshot_ts", "left_anti").unionByName(rows.select(*schema.names))
    return start_history(rows, history_root, schema)


def record_snapshot(src: Sources, history_root: str, as_of: dt.datetime,
                    rule: str = "literal", first_premium_root: str | None = None) -> DataFrame:
    """Roll up the snapshot at ``as_of`` and store it; returns the stored rows.

    Outside business hours nothing is stored and no rows are returned.  A
    missing history is created.  ``first_premium_root`` names the published
    first-premium table (see ``snapshot_at``).
    """
    spark = src.proposals.sparkSession
    rollup = rollup_at(src, as_of, first_premium_root)
    if not in_business_hours(as_of):
        return rollup.limit(0)
    stored = read_history(spark, history_root)
    ts = snapshot_hour(as_timestamp(as_of))
    if stored is not None and history_write_mode(stored, src.calendar, as_of, rule).first()["mode"] == "overwrite":
        start_history(rollup, history_root)
    else:
        replace_snapshots(rollup, spark.range(1).select(ts.alias("snapshot_ts")), history_root)
    return read_history(spark, history_root).where(F.col("snapshot_ts") == ts)


def _month_root(root: str, month: str) -> str:
    return f"{root.rstrip('/')}/month={month}"


def start_proposal_snapshots(snapshots: DataFrame, root: str) -> None:
    """Store ``snapshots`` as one table per month."""
    month = F.date_format("snapshot_ts", "yyyy-MM")
    for row in snapshots.select(month.alias("month")).distinct().collect():  # one row per month
        start_history(snapshots.where(month == row["month"]), _month_root(root, row["month"]), schemas.PROPOSAL_SNAPSHOTS)


def read_proposal_snapshots(spark, root: str) -> DataFrame:
    """The snapshots of all stored months."""
    schema = schemas.PROPOSAL_SNAPSHOTS
    months = [read_history(spark, path, schema) for path in storage.subfolders(spark, root)]
    return functools.reduce(DataFrame.unionByName, [m for m in months if m is not None],
                            spark.createDataFrame([], schema))


def record_proposal_snapshot(src: Sources, root: str, as_of: dt.datetime) -> DataFrame:
    """Store the state of every proposal in the closing at ``as_of``, in place of the
    rows of the same hour; returns the whole store.

    Outside business hours nothing is stored.  A missing store is created.
    """
    spark = src.proposals.sparkSession
    if in_business_hours(as_of):
        members = snapshot_members(src.proposals, src.calendar, current_period_value(src.calendar, as_of))
        times = spark.range(1).select(snapshot_hour(as_timestamp(as_of)).alias("snapshot_ts"))
        replace_snapshots(proposal_states(members, as_of), times, _month_root(root, f"{as_of:%Y-%m}"),
                          schemas.PROPOSAL_SNAPSHOTS)
    return read_proposal_snapshots(spark, root)


def export_snapshot(snapshot: DataFrame, export_root: str) -> DataFrame:
    """Write the snapshot ordered by arrival as a new version, and read it back."""
    storage.write_version(order_by_arrival(snapshot), export_root)
    return storage.read_current(snapshot.sparkSession, export_root, schemas.SNAPSHOT)


def backfill_instants(spark, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Full hours from ``start`` to ``end`` inclusive inside the run window."""
    first = start.replace(minute=0, second=0, microsecond=0)
    if first < start:
        first += dt.timedelta(hours=1)
    hours = max(int((end - first).total_seconds() // 3600) + 1, 0)
    stamps = spark.range(hours).select(
        (as_timestamp(first) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("as_of"))
    return stamps.where(in_run_window("as_of"))


def history_backfill(src: Sources, start: dt.datetime, end: dt.datetime,
                     done: DataFrame | None = None) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Rollups for every run-window hour from ``start`` to ``end``, from today's tables,
    period by period: (rows, their snapshot times).

    The snapshot's rows depend on the instant only through its current period,
    so each period in the range is rolled up once and stamped with each of its
    instants by a join on the period.  ``done`` names snapshot times already
    stored, which are left out.
    """
    spark = src.proposals.sparkSession
    instants = assign_current_period(backfill_instants(spark, start, end), src.calendar,
                                     "as_of", "cur").where(F.col("cur").isNotNull())
    if done is not None:
        instants = instants.join(done.select(F.col("snapshot_ts").alias("as_of")), "as_of", "left_anti")
    # One representative instant per period; the range gives a handful of periods.
    for row in instants.groupBy("cur").agg(F.min("as_of").alias("as_of")).orderBy("cur").collect():
        times = instants.where(F.col("cur") == F.lit(row["cur"])).select(F.col("as_of").alias("snapshot_ts"), "cur")
        rows = rollup_at(src, row["as_of"]).drop("snapshot_ts").withColumn("cur", F.lit(row["cur"]).cast("date"))
        # One instant per hour of the range at most: broadcast when that bound is small.
        hours = int((end - start).total_seconds() // 3600) + 1
        yield rows.join(F.broadcast(times) if hours <= BROADCAST_MAX_ROWS else times, "cur"), times


def write_backfill(src: Sources, history_root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Store the backfill, a partition per snapshot, publishing each period; a rerun
    after a stop computes only the snapshots still missing.  Returns the range's
    stored rows."""
    spark = src.proposals.sparkSession
    stored = read_history(spark, history_root)
    done = None if stored is None else stored.select("snapshot_ts").distinct()
    for rows, times in history_backfill(src, start, end, done):
        replace_snapshots(rows, times, history_root)
    hist = read_history(spark, history_root)
    if hist is None:
        return spark.createDataFrame([], schemas.HISTORY)
    return hist.where(F.col("snapshot_ts").between(as_timestamp(start), as_timestamp(end)))
