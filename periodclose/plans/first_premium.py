"""The daily first-premium job and its incremental merge.

The stored table keeps the ledger (``route``) of every row, so a merge can
combine stored and new minimums per (proposal, contract, ledger).  Readers
see the five premium columns with identical rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from periodclose import schemas
from periodclose.operators.periods import current_period_value
from periodclose.operators.premiums import (
    DATES, cohort_contracts, earliest_dates, first_nonlife_premium, life_payments, look_up_contract,
    premium_cohort, premiums_of_routing, product_routing, split_by_contract,
)
from periodclose.sources import storage
from periodclose.sources.tables import Sources, insert_into_table

STORED_COLUMNS = schemas.FIRST_PREMIUM_COLUMNS + ("route",)
KEYS = ("proposal_id", "contract_id", "route")


def published(stored: DataFrame) -> DataFrame:
    """The stored rows as readers see them: five columns, identical rows once."""
    return stored.select(*schemas.FIRST_PREMIUM_COLUMNS).distinct()


def refresh_first_premium(src: Sources, as_of, table_root: str,
                          quarantine_root: str | None = None) -> str:
    """Rebuild the first-premium table for the cohort at ``as_of`` and publish it
    as a new version; readers switch when the write has committed.

    The cohort with its contract lookup is computed once and kept in the
    shared checkpoint folder: both ledgers' branches, the life key filter and
    the quarantine read it.
    """
    cur = current_period_value(src.calendar, as_of)
    looked_up = storage.materialize(
        look_up_contract(premium_cohort(src.proposals, cur), src.proposal_contracts))
    with_contract, quarantine = split_by_contract(looked_up, src.proposal_contracts)
    fp = premiums_of_routing(product_routing(with_contract), src.nonlife_ledger,
                             src.life_allocations, src.life_receipts, with_route=True)
    path = storage.write_version(fp.select(*STORED_COLUMNS), table_root)
    if quarantine_root is not None:
        storage.write_version(quarantine, quarantine_root)
    return path


def load_premium_cohort(src: Sources, as_of, table: str, empty_first: bool = False) -> None:
    """Insert the cohort at ``as_of`` into an existing table; contract numbers follow later."""
    insert_into_table(premium_cohort(src.proposals, current_period_value(src.calendar, as_of)), table, empty_first)


def cohort_routing(src: Sources, cur) -> DataFrame:
    """Routed cohort rows of ``cur`` with their contract (ambiguous ones left out)."""
    with_contract, _ = cohort_contracts(premium_cohort(src.proposals, cur), src.proposal_contracts)
    return product_routing(with_contract)


def premium_increment(routing: DataFrame, new_ledger: DataFrame, new_allocations: DataFrame,
                      new_receipts: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Minimums over the pairs a batch of new rows takes part in, with their ledger.

    A new ledger row only affects its contract.  A life match needs an
    allocation and a receipt, so new allocations are paired with all receipts
    and all allocations with the new receipts.
    """
    nonlife = first_nonlife_premium(routing, new_ledger).withColumn("route", F.lit("nonlife"))
    keys = routing.where(F.col("route") == "life").select("proposal_id", "contract_id")
    touched = life_payments(keys, new_allocations, receipts).unionByName(life_payments(keys, allocations, new_receipts))
    life = earliest_dates(touched, "proposal_id", "contract_id").withColumn("route", F.lit("life"))
    return nonlife.select(*STORED_COLUMNS).unionByName(life.select(*STORED_COLUMNS))


def merge_first_premium(stored: DataFrame, increment: DataFrame, routing: DataFrame) -> DataFrame:
    """Stored rows merged with an increment, per (proposal, contract, ledger).

    Each date becomes the earlier of the stored and the new minimum, ignoring
    nulls; new keys are inserted and keys that left the cohort are dropped.
    Taking a minimum is idempotent, so merging the same batch twice changes
    nothing.
    """
    live = routing.where(F.col("route").isNotNull()).select(*KEYS).distinct()
    both = stored.select(*STORED_COLUMNS).unionByName(increment.select(*STORED_COLUMNS))
    kept = both.join(
        live, (both["proposal_id"] == live["proposal_id"]) & (both["route"] == live["route"])
        & both["contract_id"].eqNullSafe(live["contract_id"]), "left_semi")
    return kept.groupBy(*KEYS).agg(*[F.min(d).alias(d) for d in DATES]).select(*STORED_COLUMNS)


def upsert_first_premium(src: Sources, as_of, table_root: str, new_ledger: DataFrame,
                         new_allocations: DataFrame, new_receipts: DataFrame) -> str:
    """Merge rows loaded since the last refresh into the stored table.

    ``src`` holds all rows, old and new.  The merged table is written as a new
    version, so a stopped merge leaves the table as it was.
    """
    spark = src.proposals.sparkSession
    stored = storage.read_current(spark, table_root)
    cur = current_period_value(src.calendar, as_of)
    routing = cohort_routing(src, cur)
    increment = premium_increment(routing, new_ledger, new_allocations, new_receipts,
                                  src.life_allocations, src.life_receipts)
    if stored is None:
        stored = increment.limit(0)
    merged = merge_first_premium(stored, increment, routing)
    return storage.write_version(merged, table_root)
