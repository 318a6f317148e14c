"""How single proposals move through the stored hourly snapshots.

The input holds one row per snapshot and proposal, possibly repeated.  It is
first reduced to one row per proposal and snapshot, with map-side partial
aggregation, so the windows below see at most one row per snapshot time for a
proposal, however often its rows were stored.  Null is a status of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from periodclose.config import PROCESSED
from periodclose.functions.time import as_timestamp, elapsed_days
from periodclose.operators.common import empty_like

STATUS = ("status_group", "status")
STATUS_HISTORY_COLUMNS = ("proposal_id", *STATUS, "valid_from", "last_seen", "valid_to")


def _differs(a, b) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def _states(snapshots: DataFrame) -> DataFrame:
    """One row per proposal and snapshot; ``unclear`` when it has two statuses there."""
    state = F.struct(*STATUS)
    return (snapshots.groupBy("proposal_id", "snapshot_ts")
            .agg(F.min(state).alias("state"), F.max(state).alias("other"))
            .select("proposal_id", "snapshot_ts", "state", _differs("state", "other").alias("unclear")))


def status_stays(snapshots: DataFrame) -> DataFrame:
    """The status history with the status that followed each stay.

    A stay is a longest run of a proposal's snapshots with the same status.
    Proposals with two statuses in one snapshot are left out (see
    ``unclear_proposals``).
    """
    proposal = Window.partitionBy("proposal_id")
    in_time = proposal.orderBy("snapshot_ts")
    seen = _states(snapshots).select(
        "*", F.max("unclear").over(proposal).alias("quarantined"),
        F.max("snapshot_ts").over(proposal).alias("last_ts"),
        F.lag("snapshot_ts").over(in_time).alias("previous_ts"),
        F.lag("state").over(in_time).alias("previous"))
    starts = seen.where(~F.col("quarantined") & (F.col("previous_ts").isNull() | _differs("previous", "state")))
    after = F.lead("state").over(in_time)
    return starts.select(
        "proposal_id", *[F.col(f"state.{c}").alias(c) for c in STATUS],
        F.col("snapshot_ts").alias("valid_from"),
        # The snapshot just before the next stay begins, else the proposal's last one.
        F.coalesce(F.lead("previous_ts").over(in_time), "last_ts").alias("last_seen"),
        F.lead("snapshot_ts").over(in_time).alias("valid_to"),
        *[after[c].alias(f"next_{c}") for c in STATUS])


def proposal_status_history(snapshots: DataFrame) -> DataFrame:
    """Which status each proposal had from when to when: one row per stay."""
    return status_stays(snapshots).select(*STATUS_HISTORY_COLUMNS)


def unclear_proposals(snapshots: DataFrame) -> DataFrame:
    """All stored rows of proposals that have two statuses in one snapshot."""
    unclear = _states(snapshots).where("unclear").select("proposal_id").distinct()
    return snapshots.join(unclear, "proposal_id", "left_semi")


def status_at(events: DataFrame, stays: DataFrame, at: str = "booked_at") -> DataFrame:
    """``events`` of proposals with the last status known at their time ``at``, and since when.

    The stays of a proposal, at most one per snapshot, travel as one row.  So events are
    never sorted, and those of a proposal with very many can be split over tasks.
    """
    known = stays.groupBy("proposal_id").agg(F.collect_list(F.struct("valid_from", *STATUS)).alias("_stays"))
    last = F.array_max(F.filter("_stays", lambda stay: stay["valid_from"] <= F.col(at)))
    return events.join(known, "proposal_id", "left").withColumn("_last", last).select(
        *events.columns, F.col("_last.valid_from").alias("status_since"), *[F.col(f"_last.{c}").alias(c) for c in STATUS])


def stalled_proposals(snapshots: DataFrame, hours: int = 168) -> DataFrame:
    """Stays in an unfinished status of at least ``hours``, and the first snapshot to show it."""
    proposal = Window.partitionBy("proposal_id")
    in_time = proposal.orderBy("snapshot_ts")
    seen = _states(snapshots).select(
        "*", F.max("unclear").over(proposal).alias("quarantined"), F.lag("snapshot_ts").over(in_time).alias("previous_ts"),
        F.lag("state").over(in_time).alias("previous"))
    begins = F.when(F.col("previous_ts").isNull() | _differs("previous", "state"), F.col("snapshot_ts"))
    stays = seen.withColumn("stalled_since", F.last(begins, ignorenulls=True).over(in_time))
    unfinished = F.coalesce(F.col("state.status_group") != PROCESSED, F.lit(True))
    late = F.col("snapshot_ts") >= F.col("stalled_since") + F.make_dt_interval(hours=F.lit(hours))
    return stays.where(~F.col("quarantined") & unfinished & late).groupBy("proposal_id", "stalled_since", "state") \
        .agg(F.min("snapshot_ts").alias("noticed_at")) \
        .select("proposal_id", *[F.col(f"state.{c}").alias(c) for c in STATUS], "stalled_since", "noticed_at")


def snapshots_between(snapshots: DataFrame, start: dt.datetime, end: dt.datetime) -> tuple[DataFrame, dict[str, Column]]:
    """The rows of two snapshots and their times, ``before`` and ``after``: the latest ones at
    or before ``start`` and ``end``.  No rows unless there are both.  The times are
    resolved first, so the scan reads only these two snapshots."""
    ts = F.col("snapshot_ts")
    found = snapshots.agg(*[F.max(F.when(ts <= as_timestamp(t), ts)) for t in (start, end)]).first()
    if None in tuple(found):
        return empty_like(snapshots), dict.fromkeys(("before", "after"), F.lit(None).cast("timestamp_ntz"))
    at = dict(zip(("before", "after"), map(as_timestamp, found), strict=True))
    return snapshots.where((ts == at["before"]) | (ts == at["after"])), at


def backlog_bridge(snapshots: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per product group, how the open backlog of one snapshot became that of a later one.

    A proposal is open in a snapshot if any of its rows there is unfinished.
    """
    pair, at = snapshots_between(snapshots, start, end)
    unfinished = F.coalesce(F.col("status_group") != PROCESSED, F.lit(True))
    # True: open, False: done, null: absent.
    cases = pair.groupBy("proposal_id", "product_group").agg(*[
        F.max(F.when(F.col("snapshot_ts") == time, unfinished)).alias(side) for side, time in at.items()])
    was, now = F.col("before"), F.col("after")
    is_open = lambda side: F.coalesce(side, F.lit(False))
    return cases.where(is_open(was) | is_open(now)).groupBy("product_group").agg(
        F.count_if(was).alias("open_before"), F.count_if(was.isNull() & now).alias("entered"),
        F.count_if(~was & now).alias("reopened"), F.count_if(was & ~now).alias("processed"),
        F.count_if(was & now.isNull()).alias("dropped"), F.count_if(now).alias("open_after"))


def status_flow(stays: DataFrame) -> DataFrame:
    """Moves from one status to the next, and the mean days stayed before.

    Counted per proposal first, so a frequent move is spread over many tasks.
    """
    keys = [*STATUS, *[f"next_{c}" for c in STATUS]]
    moves = stays.where(F.col("valid_to").isNotNull())
    per_proposal = moves.groupBy(*keys, "proposal_id").agg(
        F.count(F.lit(1)).alias("moves"), F.sum(elapsed_days("valid_from", "valid_to")).alias("days"))
    return per_proposal.groupBy(*keys).agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("proposals"),
        (F.sum("days") / F.sum("moves")).alias("mean_days"))


def proposal_status_changes(snapshots: DataFrame, start: dt.datetime,
                            end: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Proposals whose status group differs between two snapshots: (changes, unclear).

    ``start`` and ``end`` each stand for the latest snapshot at or before them.
    ``unclear`` holds the stored rows of proposals with several status groups in
    one of the two snapshots.
    """
    pair, at = snapshots_between(snapshots, start, end)
    # A struct keeps a null status group apart from a missing snapshot.
    group = F.struct("status_group")
    both = pair.groupBy("proposal_id").agg(*[
        f(F.when(F.col("snapshot_ts") == at[side], group)).alias(f"{side}_{name}")
        for side in at for name, f in (("min", F.min), ("max", F.max))]) \
        .where(F.col("before_min").isNotNull() & F.col("after_min").isNotNull())
    unclear = _differs("before_min", "before_max") | _differs("after_min", "after_max")
    changes = both.where(~unclear & _differs("before_min", "after_min")).select(
        "proposal_id", at["before"].alias("before_ts"), at["after"].alias("after_ts"),
        F.col("before_min.status_group").alias("status_group_before"),
        F.col("after_min.status_group").alias("status_group_after"))
    return changes, pair.join(both.where(unclear).select("proposal_id"), "proposal_id", "left_semi")
