"""First premiums kept current while ledger, receipt and allocation rows arrive.

Spark joins the allocation and the receipt stream on the receipt and keeps
both sides as its own keyed state, in RocksDB and the checkpoint.  There is no
watermark: a booking may follow its payment by months, so no row is dropped for
lateness.  Repeated rows are removed before the join, so copies never pair up
with copies.  Ledger rows need no state.

What a micro-batch matched is reduced to minimums and merged into the stored
first-premium table, which has one row per proposal, contract and ledger.
Merging minimums is idempotent, so a batch replayed after a stop changes nothing.
The routing of cohort proposals is stored once at start, so every batch reads
the same routing; the stream of a new period starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodclose import schemas
from periodclose.operators.periods import current_period_value
from periodclose.operators.premiums import (
    DATES, eligible_allocation_keys, eligible_receipt_filter, first_nonlife_premium,
)
from periodclose.plans.first_premium import STORED_COLUMNS, cohort_routing, merge_first_premium, published
from periodclose.sources import storage
from periodclose.sources.tables import Sources
from periodclose.streaming.state import start_with_rocksdb


def _life_keys(routing: DataFrame) -> DataFrame:
    return routing.where(F.col("route") == "life").select("proposal_id", "contract_id").distinct()


def payment_stream(spark: SparkSession, routing: DataFrame, ledger_path: str, receipts_path: str,
                   allocations_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments of both ledgers: life ones by proposal, the others by contract."""
    def read(path, schema):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    receipts = (read(receipts_path, schemas.LIFE_RECEIPTS).where(eligible_receipt_filter())
                .select("receipt_id", "paid_at", "received_at").dropDuplicates())
    allocations = (eligible_allocation_keys(read(allocations_path, schemas.LIFE_ALLOCATIONS))
                   .join(_life_keys(routing).select("proposal_id").distinct(), "proposal_id", "left_semi")
                   .dropDuplicates())
    life = allocations.join(receipts, "receipt_id").select("proposal_id", *DATES)
    nonlife = read(ledger_path, schemas.NONLIFE_LEDGER).select("contract_id", *DATES)
    return nonlife.unionByName(life, allowMissingColumns=True)


def merge_payments(batch: DataFrame, routing: DataFrame, root: str) -> None:
    """Merge the minimums of one micro-batch into the stored first premiums."""
    spark = batch.sparkSession
    # Both branches below read the batch; stored once, the stream's state is updated once.
    batch = storage.materialize(batch)
    nonlife = first_nonlife_premium(routing, batch.where(F.col("proposal_id").isNull())) \
        .withColumn("route", F.lit("nonlife"))
    paid = batch.where(F.col("proposal_id").isNotNull()).groupBy("proposal_id") \
        .agg(*[F.min(d).alias(d) for d in DATES])
    life = _life_keys(routing).join(paid, "proposal_id").withColumn("route", F.lit("life"))
    increment = nonlife.select(*STORED_COLUMNS).unionByName(life.select(*STORED_COLUMNS))
    stored = storage.read_current(spark, f"{root}/first_premium")
    merged = merge_first_premium(increment.limit(0) if stored is None else stored, increment, routing)
    storage.write_version(merged, f"{root}/first_premium")


def start_first_premium_stream(src: Sources, as_of, ledger_path: str, receipts_path: str,
                               allocations_path: str, root: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None, interval: str = "1 hour"):
    """Store the routing of the cohort at ``as_of`` (once per ``root``) and start
    the stream; a restart with the same ``root`` resumes from its checkpoint.

    Unless ``available_now``, a batch runs every ``interval``; each publishes a
    new version of the first-premium table.
    """
    spark = src.proposals.sparkSession
    routing = storage.read_current(spark, f"{root}/routing")
    if routing is None:
        cur = current_period_value(src.calendar, as_of)
        storage.write_version(cohort_routing(src, cur), f"{root}/routing")
        routing = storage.read_current(spark, f"{root}/routing")
    payments = payment_stream(spark, routing, ledger_path, receipts_path, allocations_path,
                              max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    writer = (payments.writeStream.foreachBatch(lambda batch, _: merge_payments(batch, routing, root))
              .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger))
    return start_with_rocksdb(spark, writer)


def read_first_premium(spark: SparkSession, root: str) -> DataFrame | None:
    """The maintained first premiums, five columns, identical rows once."""
    stored = storage.read_current(spark, f"{root}/first_premium")
    return None if stored is None else published(stored)
