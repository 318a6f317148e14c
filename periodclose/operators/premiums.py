"""First premium of each proposal, from the non-life ledger and the life receipts.

The three dates (paid, received, booked) are independent minimums and may
come from different payments.  A minimum does not change when a row is
repeated, so the ledgers are aggregated before they are joined: the
non-life ledger collapses to one row per contract and the life receipts to
one row per receipt with map-side partial aggregation.  A contract holding a
large share of the ledger therefore never reaches a single task as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from periodclose import config
from periodclose.functions.text import ascii_fold
from periodclose.functions.time import as_timestamp
from periodclose.operators.common import empty_like, unbroadcast
from periodclose.operators.periods import lookback_start

DATES = ("paid_at", "received_at", "booked_at")


def premium_cohort(proposals: DataFrame, cur: dt.date | None,
                   months: int = config.PREMIUM_LOOKBACK_MONTHS) -> DataFrame:
    """Distinct (proposal_id, folded product_group) of arrivals since ``cur`` minus ``months``."""
    if cur is None:
        return empty_like(proposals.select("proposal_id", "product_group"))
    start = as_timestamp(lookback_start(cur, months))
    return (proposals.where(F.col("arrived_at") >= start)
            .select("proposal_id", ascii_fold("product_group").alias("product_group"))
            .distinct())


def contract_map(proposal_contracts: DataFrame) -> DataFrame:
    """Per proposal: ``ambiguous``, whether it has different map rows (a null contract
    differs from any other), and ``contract_id``, meaningful when it has not.

    The rows meet by proposal before they are grouped, so one sort serves the
    grouping and a join by proposal that follows.
    """
    lowest, highest = F.min("contract_id"), F.max("contract_id")
    some_null = (F.count("contract_id") > 0) & (F.count("contract_id") < F.count(F.lit(1)))
    return (proposal_contracts.select("proposal_id", "contract_id").repartition("proposal_id")
            .groupBy("proposal_id")
            .agg(lowest.alias("contract_id"), (some_null | ~lowest.eqNullSafe(highest)).alias("ambiguous")))


def look_up_contract(rows: DataFrame, proposal_contracts: DataFrame) -> DataFrame:
    """``rows`` with ``contract_id`` and ``ambiguous`` of their proposal (null
    when the proposal has no map row); split it with ``split_by_contract``."""
    return rows.join(unbroadcast(contract_map(proposal_contracts)), "proposal_id", "left")


def split_by_contract(looked_up: DataFrame, proposal_contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with their single contract, distinct map rows of ambiguously mapped proposals)."""
    good = looked_up.where(~F.coalesce("ambiguous", F.lit(False))).drop("ambiguous")
    ambiguous = looked_up.where("ambiguous").select("proposal_id")
    map_rows = proposal_contracts.select("proposal_id", "contract_id").distinct()
    quarantine = map_rows.join(ambiguous, "proposal_id", "left_semi")
    return good, quarantine


def attach_contract(rows: DataFrame, proposal_contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach the single contract of each row's proposal.

    Returns (rows with ``contract_id``, quarantine).  No map row gives a null
    contract; a proposal with two or more distinct map rows goes to the
    quarantine with its map rows instead.
    """
    return split_by_contract(look_up_contract(rows, proposal_contracts), proposal_contracts)


def cohort_contracts(cohort: DataFrame, proposal_contracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    return attach_contract(cohort, proposal_contracts)


def route_column(product_group: str = "product_group", life: str = config.LIFE_PRODUCT):
    pg = F.col(product_group)
    return F.when(pg == life, F.lit("life")).when(pg.isNotNull(), F.lit("nonlife"))


def product_routing(cohort_with_contracts: DataFrame, life: str = config.LIFE_PRODUCT) -> DataFrame:
    """Route each row to the life or non-life ledger by its folded product group;
    a null group is routed to neither."""
    return cohort_with_contracts.withColumn("route", route_column(life=life))


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """Distinct receipts over the six columns the premium jobs read."""
    return receipts.select("receipt_id", "payment_mode", "receipt_type", "movement_code",
                           "paid_at", "received_at").distinct()


def eligible_allocation_filter():
    return ((F.col("entity_type") == config.LIFE_ENTITY_TYPE)
            & (F.col("allocation_status") == config.LIFE_ALLOCATION_STATUS)
            & (F.col("country") == config.LIFE_COUNTRY)
            & (F.col("currency") == config.LIFE_CURRENCY))


def eligible_receipt_filter():
    return F.col("receipt_type").isin(list(config.LIFE_RECEIPT_TYPES))


def eligible_life_allocations(allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Qualifying allocations (repeats once) paired with qualifying distinct receipts."""
    alloc = (allocations.where(eligible_allocation_filter())
             .select("allocation_id", "proposal_id", "receipt_id", "booked_at").distinct())
    rec = distinct_receipts(receipts).where(eligible_receipt_filter())
    return alloc.join(rec, "receipt_id").select(
        "allocation_id", "proposal_id", "receipt_id", "booked_at", "payment_mode",
        "receipt_type", "movement_code", "paid_at", "received_at")


def earliest_dates(payments: DataFrame, *keys: str) -> DataFrame:
    """Independent minimum paid, received and booked date per ``keys``."""
    return payments.groupBy(*keys).agg(*[F.min(d).alias(d) for d in DATES])


def nonlife_contract_minimums(ledger: DataFrame) -> DataFrame:
    """Independent minimum paid, received and booked date per contract."""
    return earliest_dates(ledger, "contract_id")


def eligible_allocation_keys(allocations: DataFrame) -> DataFrame:
    """(proposal_id, receipt_id, booked_at) of allocations that count as premium."""
    return (allocations.where(eligible_allocation_filter() & F.col("proposal_id").isNotNull())
            .select("proposal_id", "receipt_id", "booked_at"))


def eligible_receipt_minimums(receipts: DataFrame) -> DataFrame:
    """Per eligible receipt id: minimum paid and received date.  Repeated and
    re-posted receipts collapse here, before any join."""
    return (receipts.where(eligible_receipt_filter())
            .groupBy("receipt_id")
            .agg(F.min("paid_at").alias("paid_at"), F.min("received_at").alias("received_at")))


def life_payments(keys: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """``keys`` (with ``proposal_id``) once for each eligible allocation of the proposal that
    has an eligible receipt: the receipt's minimum paid and received date and the
    allocation's booking date.

    The keys pass through the joins themselves, so they are worked out once.  Repeated
    keys repeat their payments, which changes no minimum.
    """
    return (keys.join(unbroadcast(eligible_allocation_keys(allocations)), "proposal_id")
            .join(unbroadcast(eligible_receipt_minimums(receipts)), "receipt_id").select(*keys.columns, *DATES))


def booked_payments(routing: DataFrame, ledger: DataFrame, allocations: DataFrame, receipts: DataFrame,
                    since: dt.datetime) -> DataFrame:
    """Single payments of routed proposals booked from ``since`` on: route, proposal, payment
    and booking time.  Proposals sharing a contract each get its payments."""
    booked = F.col("booked_at") >= as_timestamp(since)
    contracts = routing.where((F.col("route") == "nonlife") & F.col("contract_id").isNotNull()) \
        .select("proposal_id", "contract_id").distinct()
    nonlife = ledger.where(booked).select(F.col("ledger_id").alias("payment_id"), "contract_id", "booked_at").distinct() \
        .join(contracts, "contract_id").select(F.lit("nonlife").alias("route"), "proposal_id", "payment_id", "booked_at")
    life = eligible_life_allocations(allocations.where(booked), receipts) \
        .join(routing.where(F.col("route") == "life").select("proposal_id"), "proposal_id", "left_semi") \
        .select(F.lit("life").alias("route"), "proposal_id", F.col("allocation_id").alias("payment_id"), "booked_at")
    return nonlife.unionByName(life).distinct()


def first_nonlife_premium(routing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per non-life (proposal_id, contract_id) with a ledger payment: the contract's minimums."""
    keys = (routing.where((F.col("route") == "nonlife") & F.col("contract_id").isNotNull())
            .select("proposal_id", "contract_id").distinct())
    return keys.join(unbroadcast(nonlife_contract_minimums(ledger)), "contract_id").select(
        "proposal_id", "contract_id", *DATES)


def first_life_premium(routing: DataFrame, allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per life (proposal_id, contract_id) with an eligible payment; no contract is needed."""
    keys = routing.where(F.col("route") == "life").select("proposal_id", "contract_id")
    return earliest_dates(life_payments(keys, allocations, receipts), "proposal_id", "contract_id")


def union_premiums(nonlife: DataFrame, life: DataFrame, with_route: bool = False) -> DataFrame:
    """Union of both ledgers' rows, identical rows once."""
    if with_route:
        nonlife = nonlife.withColumn("route", F.lit("nonlife"))
        life = life.withColumn("route", F.lit("life"))
    return nonlife.unionByName(life).distinct()


def premiums_of_routing(routing: DataFrame, ledger: DataFrame, allocations: DataFrame,
                        receipts: DataFrame, with_route: bool = False) -> DataFrame:
    """First premium dates of routed cohort rows, from both ledgers."""
    nonlife = first_nonlife_premium(routing, ledger)
    life = first_life_premium(routing, allocations, receipts)
    return union_premiums(nonlife, life, with_route)


def first_premium(proposals: DataFrame, proposal_contracts: DataFrame, ledger: DataFrame,
                  allocations: DataFrame, receipts: DataFrame, cur: dt.date | None,
                  months: int = config.PREMIUM_LOOKBACK_MONTHS,
                  with_route: bool = False) -> tuple[DataFrame, DataFrame]:
    """First premium dates of the cohort of ``cur``: (result, quarantine).

    The quarantine holds cohort proposals the contract map links ambiguously.
    With ``with_route`` the result keeps the ledger each row came from.
    """
    cohort = premium_cohort(proposals, cur, months)
    with_contract, quarantine = cohort_contracts(cohort, proposal_contracts)
    routing = product_routing(with_contract)
    return premiums_of_routing(routing, ledger, allocations, receipts, with_route), quarantine
