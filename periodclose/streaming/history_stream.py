"""Continuous ingestion of the appended history log.

The log is read as a file stream: every new file in the log folder is a
micro-batch.  Duplicates are dropped over all eleven parsed columns with no
watermark, so a copy is recognised however late it arrives (the state keeps
one entry per distinct history row).  The file sink and the checkpoint make
each row land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodclose import schemas
from periodclose.functions.time import parse_timestamp
from periodclose.operators.history import load_history_log, slice_history
from periodclose.sources import storage


def read_log_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The history log as an append-only stream of Parquet files (a folder or glob)."""
    reader = spark.readStream.schema(schemas.CLOSING_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_path)


def start_history_ingest(spark: SparkSession, log_path: str, history_path: str,
                         quarantine_path: str, checkpoint_root: str, available_now: bool = True):
    """Start the two streaming queries: clean history and quarantine.  Returns them."""
    log = read_log_stream(spark, log_path)
    clean = (load_history_log(log).where(F.col("snapshot_ts").isNotNull())
             .dropDuplicates(list(schemas.HISTORY_COLUMNS)))
    bad = log.where(parse_timestamp("snapshot_ts").isNull())
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    # A snapshot's rows meet in one task, so a batch writes one file per snapshot, not one per task and snapshot.
    q_clean = (clean.repartition("snapshot_ts").writeStream.format("parquet").partitionBy("snapshot_ts")
               .option("path", history_path)
               .option("checkpointLocation", f"{checkpoint_root}/history")
               .trigger(**trigger).start())
    q_bad = (bad.writeStream.format("parquet").option("path", quarantine_path)
             .option("checkpointLocation", f"{checkpoint_root}/quarantine")
             .trigger(**trigger).start())
    return q_clean, q_bad


def read_ingested_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history written by the stream; the sink's log lists committed files only."""
    return spark.read.schema(schemas.HISTORY).parquet(history_path).select(*schemas.HISTORY_COLUMNS)


def _publish_series(batch: DataFrame, batch_id: int, root: str) -> None:
    # The complete result of the batch replaces the series as a new version;
    # replaying a batch rewrites the same result.
    storage.write_version(batch, root)


def start_volume_series(spark: SparkSession, log_path: str, series_root: str, checkpoint: str,
                        products=None, channels=None, available_now: bool = True):
    """Keep the volume series of a selection current.  Late or repeated lines of
    an earlier snapshot update that snapshot's volume (complete output; the
    series holds one row per snapshot)."""
    log = read_log_stream(spark, log_path)
    rows = (load_history_log(log).where(F.col("snapshot_ts").isNotNull())
            .dropDuplicates(list(schemas.HISTORY_COLUMNS)))
    series = (slice_history(rows, products, channels).groupBy("snapshot_ts")
              .agg(F.sum("n").cast("bigint").alias("volume")))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (series.writeStream.outputMode("complete")
            .foreachBatch(lambda df, bid: _publish_series(df, bid, series_root))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
