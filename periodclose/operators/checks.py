"""Validation queries over the sources and the history log.

Each names rows that break an assumption the closing jobs rely on.  Counts of
distinct values per key are taken in two aggregation levels (distinct pairs,
then per key), so a key holding a large share of the rows is spread over
many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from periodclose import config, schemas
from periodclose.functions.text import ascii_fold
from periodclose.functions.time import elapsed_days


def contract_mapping_conflicts(proposal_contracts: DataFrame, proposals: DataFrame) -> DataFrame:
    """Proposals with two or more distinct map rows (a null contract counts)."""
    rows = proposal_contracts.select("proposal_id", "contract_id").distinct()
    per = rows.groupBy("proposal_id").agg(
        F.count(F.lit(1)).alias("map_rows"), F.count("contract_id").alias("contracts"))
    conflicts = per.where(F.col("map_rows") >= 2)
    known = proposals.select("proposal_id").distinct().withColumn("_in", F.lit(True))
    return conflicts.join(known, "proposal_id", "left").select(
        "proposal_id", "map_rows", "contracts",
        F.coalesce("_in", F.lit(False)).alias("in_proposals"))


def orphan_ledger_payments(ledger: DataFrame, proposal_contracts: DataFrame) -> DataFrame:
    """Ledger contracts no proposal maps to, compared exactly."""
    entries = ledger.groupBy("contract_id", "ledger_id").agg(
        F.min("paid_at").alias("_first"), F.max("paid_at").alias("_last"))
    per = entries.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("entries"), F.min("_first").alias("first_paid"),
        F.max("_last").alias("last_paid"))
    mapped = proposal_contracts.where(F.col("contract_id").isNotNull()).select("contract_id")
    return per.join(mapped, "contract_id", "left_anti")


def _shortened(text: str) -> Column:
    """The text itself and every text that deleting one of its characters gives."""
    c, length = F.col(text), F.char_length(text)
    without = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(c.substr(F.lit(1), i - 1), c.substr(i + 1, length)))
    return F.array_distinct(F.concat(F.array(c), F.when(length > 0, without).otherwise(F.array().cast("array<string>"))))


def orphan_payment_candidates(orphans: DataFrame, proposal_contracts: DataFrame) -> DataFrame:
    """Known contracts that are one typing error away from a ledger contract nobody maps.

    Two ids one edit apart share a text with at most one character deleted from each.
    So both sides are joined on these texts, some ten an id, and only pairs that meet
    have their edit distance checked.
    """
    known = proposal_contracts.where(F.col("contract_id").isNotNull()).select(F.col("contract_id").alias("known_contract_id")).distinct()
    index = known.select("known_contract_id", F.explode(_shortened("known_contract_id")).alias("part"))
    pairs = orphans.select("contract_id").distinct().select("contract_id", F.explode(_shortened("contract_id")).alias("part")) \
        .join(index, "part").where(F.levenshtein("contract_id", "known_contract_id") == 1).drop("part").distinct()
    return pairs.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("contract_id")))


def payment_before_arrival(first_premium: DataFrame, proposals: DataFrame) -> DataFrame:
    """First premiums paid before the day their proposal arrived."""
    arrived = (proposals.where(F.col("arrived_at").isNotNull())
               .groupBy("proposal_id").agg(F.min("arrived_at").alias("arrived_at")))
    rows = first_premium.where(F.col("paid_at").isNotNull()).join(arrived, "proposal_id")
    early = rows.where(F.col("paid_at") < F.to_date("arrived_at").cast("timestamp_ntz"))
    return early.select(
        "proposal_id", "contract_id", "arrived_at", "paid_at",
        F.datediff(F.to_date("arrived_at"), F.to_date("paid_at")).cast("int").alias("days_early"))


def duplicate_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Ledger ids on more than one row: copies, and distinct variants among them."""
    per_row = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_k"))
    per = per_row.groupBy("ledger_id").agg(
        F.sum("_k").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per.where(F.col("copies") > 1)


def receipt_id_conflicts(distinct_receipts: DataFrame) -> DataFrame:
    """Receipt ids with several distinct receipt records."""
    codes = distinct_receipts.groupBy("receipt_id", "movement_code").agg(
        F.count(F.lit(1)).alias("_k"))
    per = codes.groupBy("receipt_id").agg(
        F.sum("_k").cast("bigint").alias("variants"),
        F.count("movement_code").alias("movement_codes"))
    return per.where(F.col("variants") > 1)


def proposal_duplicates(proposals: DataFrame) -> DataFrame:
    """Proposal numbers on more than one extract row."""
    per_row = proposals.groupBy(*schemas.PROPOSAL_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    per = per_row.groupBy("proposal_id").agg(
        F.sum("_k").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per.where(F.col("rows") > 1)


def late_bookings(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Distinct ledger rows booked more than ``days`` days after payment."""
    rows = ledger.distinct().where(
        F.col("booked_at") > F.col("paid_at") + F.make_dt_interval(F.lit(days)))
    return rows.select("ledger_id", "contract_id", "paid_at", "booked_at",
                       elapsed_days("paid_at", "booked_at").alias("delay_days"))


def unmatched_allocations(allocations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct allocations whose receipt id is not a receipt."""
    alloc = allocations.select("allocation_id", "proposal_id", "receipt_id", "booked_at").distinct()
    return alloc.join(receipts.select("receipt_id"), "receipt_id", "left_anti").select(
        "allocation_id", "proposal_id", "receipt_id", "booked_at")


def status_close_mismatch(proposals: DataFrame) -> DataFrame:
    """Distinct proposals whose folded status group disagrees with their closing time.

    The issues of a row depend only on its own columns, so rows without an
    issue are dropped before the distinct: only the problem rows are shuffled.
    """
    status_group = ascii_fold("status_group")
    done = F.coalesce(status_group == config.PROCESSED, F.lit(False))
    closed = F.col("closed_at").isNotNull()
    issues = F.array_compact(F.array(
        F.when(done & ~closed, F.lit("processed_open")),
        F.when(closed & ~done, F.lit("closed_unprocessed")),
        F.when(F.col("closed_at") < F.col("arrived_at"), F.lit("closed_before_arrival"))))
    flagged = proposals.select(*schemas.PROPOSAL_COLUMNS, issues.alias("_issues"))
    rows = flagged.where(F.size("_issues") > 0).distinct()
    return rows.select("proposal_id", status_group.alias("status_group"), "arrived_at", "closed_at",
                       F.explode("_issues").alias("issue"))


def calendar_anomalies(cal: DataFrame) -> DataFrame:
    """(period, issue) pairs where the calendar breaks an assumption of the lookups.

    The calendar is a small fixed dimension; its windows see one row per period.
    """
    a, c, p = F.col("arrival_cutoff"), F.col("close_cutoff"), F.col("period")
    row_issues = F.array(
        F.when(a.isNull() | c.isNull(), F.lit("null_cutoff")),
        F.when(c < a, F.lit("close_before_arrival")),
        F.when(F.dayofmonth(p) != 1, F.lit("not_month_start")),
        F.when((a.isNotNull() & (F.trunc(a, "month") != F.trunc(p, "month")))
               | (c.isNotNull() & (F.trunc(c, "month") != F.trunc(p, "month"))),
               F.lit("other_month")))
    per_row = cal.select("period", F.explode(F.array_compact(row_issues)).alias("issue"))

    counted = cal.groupBy("period", "arrival_cutoff", "close_cutoff").agg(F.count(F.lit(1)).alias("_k"))
    repeated = counted.where(F.col("_k") > 1).select("period", F.lit("repeated").alias("issue"))
    per_period = counted.groupBy("period").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("arrival_cutoff").alias("_min_a"), F.max("arrival_cutoff").alias("_max_a"),
        F.min("close_cutoff").alias("_min_c"), F.max("close_cutoff").alias("_max_c"))
    earlier = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    per_period = per_period.withColumns({
        "_prev_a": F.max("_max_a").over(earlier), "_prev_c": F.max("_max_c").over(earlier)})
    period_issues = F.array(
        F.when(F.col("_rows") >= 2, F.lit("period_repeated")),
        F.when((F.col("_prev_a") >= F.col("_min_a")) | (F.col("_prev_c") >= F.col("_min_c")),
               F.lit("out_of_order")))
    per_p = per_period.select("period", F.explode(F.array_compact(period_issues)).alias("issue"))
    return per_row.unionByName(repeated).unionByName(per_p).distinct()
