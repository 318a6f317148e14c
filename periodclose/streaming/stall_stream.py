"""Proposals stuck in one status, reported while the hourly snapshots arrive.

Spark keeps each proposal's snapshots as keyed state without a watermark, as one
stored late may add, shift or withdraw a stall.  Every batch works out the stalls of
the proposals it touched and puts them in place of their earlier ones, so a batch
replayed after a stop neither loses nor repeats a stall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodclose import schemas
from periodclose.operators.proposal_history import STATUS, stalled_proposals
from periodclose.sources import storage
from periodclose.streaming.state import start_with_rocksdb


def replace_stalls(batch: DataFrame, root: str, hours: int) -> None:
    """Publish the stalls with those of the batch's proposals renewed."""
    touched = storage.materialize(batch)  # read twice below; the stream's state is updated once
    stalls = stalled_proposals(touched.select("proposal_id", F.inline("seen")), hours)
    stored = storage.read_current(batch.sparkSession, root)
    if stored is not None:
        stalls = stored.join(touched.select("proposal_id"), "proposal_id", "left_anti").unionByName(stalls)
    storage.write_version(stalls, root)


def start_stall_stream(spark: SparkSession, snapshots_path: str, stalls_root: str, checkpoint: str, hours: int = 168,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the table of stalls under ``stalls_root`` current from a folder or glob of
    snapshot files; a restart with the same ``checkpoint`` goes on where it stopped."""
    reader = spark.readStream.schema(schemas.PROPOSAL_SNAPSHOTS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    seen = reader.parquet(snapshots_path).groupBy("proposal_id").agg(
        F.collect_set(F.struct("snapshot_ts", *STATUS)).alias("seen"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 hour"}
    return start_with_rocksdb(spark, seen.writeStream.outputMode("update")
                              .foreachBatch(lambda batch, _: replace_stalls(batch, stalls_root, hours))
                              .option("checkpointLocation", checkpoint).trigger(**trigger))
