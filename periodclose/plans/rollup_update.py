"""The stored rollup of a snapshot, kept current from the changed proposals alone.

The rollup is stored as sums that can be added and taken away: proposals, their
total turnaround and how many have none.  The rows that a changed proposal had
before count negative, those it has now positive.  An update reads the rollup of one
extract and publishes that of the next under its own root, so the same changes
applied twice give the same rollup.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, functions as F

from periodclose import schemas
from periodclose.operators.snapshot import add_premium_flag, age_rollup
from periodclose.plans.snapshot_job import snapshot_at
from periodclose.sources import storage
from periodclose.sources.tables import Sources

KEYS = [k for k in schemas.HISTORY_KEYS if k != "arrival_age"]
SUMS = ("n", "days", "unknown")


def snapshot_sums(snapshot: DataFrame) -> DataFrame:
    """Sums of a period snapshot by the rollup keys.  Decimals add up without rounding."""
    return add_premium_flag(snapshot).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col("turnaround_days").cast("decimal(28,10)")), F.lit(0)).alias("days"),
        F.count_if(F.col("turnaround_days").isNull()).alias("unknown"))


def changed_proposals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of proposals whose rows differ between two extracts, for sources that do not name them."""
    # Whole rows are grouped once, repeats and all: a row found on one side only has changed.
    sides = before.withColumn("after", F.lit(False)).unionByName(after.withColumn("after", F.lit(True)))
    found = sides.groupBy(*before.columns).agg(F.min("after").alias("lowest"), F.max("after").alias("highest"))
    return found.where("lowest = highest").select("proposal_id").distinct()


def store_rollup(src: Sources, as_of, root: str, first_premium_root: str | None = None) -> str:
    """Store the rollup of all proposals, to be updated from there on."""
    return storage.write_version(snapshot_sums(snapshot_at(src, as_of, first_premium_root)), root)


def update_rollup(src: Sources, before: DataFrame, changed: DataFrame, as_of, stored_root: str, root: str,
                  first_premium_root: str | None = None) -> str:
    """Publish under ``root`` the rollup stored under ``stored_root``, brought up to date.

    ``before`` holds the earlier rows of the proposals named in ``changed``, ``src`` the
    present ones; rows of other proposals are not read further.
    """
    changed = storage.materialize(changed.select("proposal_id").distinct())

    def sums(proposals: DataFrame) -> DataFrame:
        rows = dataclasses.replace(src, proposals=proposals.join(changed, "proposal_id", "left_semi"))
        return snapshot_sums(snapshot_at(rows, as_of, first_premium_root))

    gone = sums(before).select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS])
    stored = storage.read_current(src.proposals.sparkSession, stored_root)
    merged = stored.unionByName(gone).unionByName(sums(src.proposals)).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    return storage.write_version(merged.where("n != 0").select(*KEYS, *[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in SUMS]), root)


def read_rollup(spark, root: str) -> DataFrame:
    """The rollup as the history stores it: strict means and arrival ages worked out from the sums."""
    mean = F.when(F.col("unknown") == 0, F.col("days").cast("double") / F.col("n"))
    return age_rollup(storage.read_current(spark, root).withColumn("avg_turnaround", mean))
