"""Ad hoc contract-level extract of the proposals of the period being closed.

Premium dates are taken per contract: proposals that share a contract share
its first premium.  A contract that would get two different date rows (a
life and a non-life one) cannot be looked up, so its proposals go to a
quarantine, as do proposals the contract map links ambiguously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from periodclose import config
from periodclose.functions.text import ascii_fold, channel_category
from periodclose.operators.periods import current_period_value, with_periods
from periodclose.operators.premiums import (
    DATES, earliest_dates, life_payments, look_up_contract, nonlife_contract_minimums, split_by_contract,
)
from periodclose.operators.proposals import in_closing_scope, proposals_since
from periodclose.sources import storage
from periodclose.sources.tables import Sources


def contract_scope(src: Sources, as_of, start=config.CONTRACT_EXTRACT_START,
                   materialized: bool = False) -> tuple[DataFrame, DataFrame]:
    """(in-period proposals since ``start`` with their contract, ambiguous ones).

    With ``materialized`` the scope is computed once and kept in the shared
    checkpoint folder: the extract reads it in five places (both ledgers, the
    rows with and without a contract, and the quarantine), which would
    otherwise each scan the proposals and look up their periods again.
    """
    cur = current_period_value(src.calendar, as_of)
    rows = proposals_since(src.proposals, start)
    if cur is None:
        rows = rows.where(F.lit(False)).withColumns(
            {"arrival_period": F.lit(None).cast("date"), "close_period": F.lit(None).cast("date")})
    else:
        rows = in_closing_scope(with_periods(rows, src.calendar), cur)
    looked_up = look_up_contract(rows, src.proposal_contracts)
    if materialized:
        looked_up = storage.materialize(looked_up)
    return split_by_contract(looked_up, src.proposal_contracts)


def first_premium_by_contract(scope: DataFrame, src: Sources,
                              life: str = config.LIFE_PRODUCT) -> DataFrame:
    """Earliest payment dates per contract of the scope, from both ledgers."""
    pg = ascii_fold("product_group")
    nonlife_contracts = (scope.where(pg.isNotNull() & (pg != life) & F.col("contract_id").isNotNull())
                         .select("contract_id").distinct())
    nonlife = nonlife_contracts.join(nonlife_contract_minimums(src.nonlife_ledger), "contract_id")
    life_rows = scope.where(pg == life).select("proposal_id", "contract_id")
    life_by_contract = earliest_dates(life_payments(life_rows, src.life_allocations, src.life_receipts), "contract_id")
    cols = ("contract_id",) + DATES
    return nonlife.select(*cols).unionByName(life_by_contract.select(*cols)).distinct()


def premium_label(booked_at: str = "booked_at"):
    return F.when(F.col(booked_at).isNotNull(), F.lit(config.BOOKED_LABEL)) \
        .otherwise(F.lit(config.NOT_BOOKED_LABEL))


def contract_status(src: Sources, as_of, start=config.CONTRACT_EXTRACT_START,
                    materialized: bool = False) -> tuple[DataFrame, DataFrame]:
    """(extract, quarantine).  The quarantine names ambiguously mapped proposals
    (``reason`` 'ambiguous_map') and proposals of conflicting contracts
    ('conflicting_contract').  ``materialized`` as for ``contract_scope``."""
    scope, ambiguous = contract_scope(src, as_of, start, materialized)
    by_contract = first_premium_by_contract(scope, src)
    # Per contract: its number of distinct date rows and their minimums (used
    # only when there is exactly one).  One row per in-scope contract: when
    # materialized, the ledgers are aggregated once for extract and quarantine.
    counted = by_contract.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.min(d).alias(d) for d in DATES])
    if materialized:
        counted = storage.materialize(counted)

    rows = scope.select(
        "proposal_id", ascii_fold("product_group").alias("product_group"),
        channel_category("channel_code").alias("channel"),
        ascii_fold("status_group").alias("status_group"), ascii_fold("status").alias("status"),
        "arrived_at", "closed_at", "arrival_period", "close_period", "contract_id")
    # Rows without a contract skip the join: a shared null key would meet in one task.
    no_contract = rows.where(F.col("contract_id").isNull()).withColumns(
        {d: F.lit(None).cast("timestamp_ntz") for d in DATES})
    looked_up = rows.where(F.col("contract_id").isNotNull()).join(counted, "contract_id", "left")
    single = looked_up.where(F.coalesce(F.col("_rows"), F.lit(0)) <= 1)
    cols = ["proposal_id", "product_group", "channel", "status_group", "status", "arrived_at",
            "closed_at", "arrival_period", "close_period", "contract_id", *DATES]
    extract = no_contract.select(*cols).unionByName(single.select(*cols))
    extract = extract.withColumn("premium_label", premium_label())

    q_conflict = (looked_up.where(F.col("_rows") > 1).select("proposal_id", "contract_id")
                  .withColumn("reason", F.lit("conflicting_contract")))
    q_map = ambiguous.select("proposal_id", "contract_id").withColumn("reason", F.lit("ambiguous_map"))
    return extract, q_map.unionByName(q_conflict).distinct()


def write_contract_status(src: Sources, as_of, table_root: str, quarantine_root: str,
                          start: dt.datetime = config.CONTRACT_EXTRACT_START) -> str:
    """Write the extract as a new version of its table (replacing the previous one)."""
    extract, quarantine = contract_status(src, as_of, start, materialized=True)
    path = storage.write_version(extract, table_root)
    storage.write_version(quarantine, quarantine_root)
    return path
