"""Open proposals over time, and proposals of one contract that were open together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from periodclose.sources.storage import materialize


def _spans(proposals: DataFrame) -> DataFrame:
    return proposals.where(F.col("arrived_at").isNotNull()).select("proposal_id", "arrived_at", "closed_at").distinct()


def open_proposals_timeline(proposals: DataFrame) -> DataFrame:
    """Arrivals, closings and open proposals at every instant with an arrival or closing.

    A sweep over the events: they are counted per instant, each day's running total
    starts from the sum of all earlier days, and only that sum, one row per day, is
    made in one piece.
    """
    cases = _spans(proposals).where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("arrived_at")))
    event = lambda at, arrived: F.struct(F.col(at).alias("at"), F.lit(arrived).alias("arrived"), F.lit(1 - arrived).alias("closed"))
    events = cases.select(F.inline(F.array(event("arrived_at", 1), event("closed_at", 0)))).where(F.col("at").isNotNull())
    moments = materialize(events.groupBy("at").agg(F.sum("arrived").alias("arrived"), F.sum("closed").alias("closed"))
                          .withColumn("day", F.to_date("at")))
    change = F.sum(F.col("arrived") - F.col("closed"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(change.alias("change")) \
        .select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    in_day = change.over(Window.partitionBy("day").orderBy("at"))
    return moments.withColumn("in_day", in_day).join(days, "day").select(
        "at", "arrived", "closed", (F.col("before") + F.col("in_day")).alias("open"))


def concurrent_proposals(proposals: DataFrame, proposal_contracts: DataFrame, bucket_days: int = 30) -> DataFrame:
    """Pairs of proposals of one contract that were open at the same time, and when.

    The overlap of two spans begins when the later one arrives.  So each span is
    looked up once, in the time bucket of its arrival, among the spans that reach
    into that bucket: a pair is found once, and the proposals of a large contract are
    spread over its buckets.  Contracts with one proposal are left out before.
    """
    spans = _spans(proposals).where(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("arrived_at")))
    contracts = proposal_contracts.where(F.col("contract_id").isNotNull()).select("proposal_id", "contract_id").distinct()
    spans = spans.join(contracts, "proposal_id")
    shared = spans.groupBy("contract_id").agg(F.max("arrived_at").alias("last_arrival"), F.min("proposal_id").alias("least"),
                                              F.max("proposal_id").alias("most")).where("least < most")
    spans = materialize(spans.join(shared.select("contract_id", "last_arrival"), "contract_id"))
    bucket = lambda time: F.floor(F.unix_date(F.to_date(time)) / bucket_days)
    span = F.struct("arrived_at", "closed_at", "proposal_id")
    later = spans.select("contract_id", bucket("arrived_at").alias("bucket"), span.alias("b"))
    earlier = spans.select("contract_id", F.explode(F.sequence(
        bucket("arrived_at"), bucket(F.least("closed_at", "last_arrival")))).alias("bucket"), span.alias("a"))
    first = (F.col("a.arrived_at") < F.col("b.arrived_at")) | (
        (F.col("a.arrived_at") == F.col("b.arrived_at")) & (F.col("a.proposal_id") < F.col("b.proposal_id")))
    meets = F.col("a.closed_at").isNull() | (F.col("a.closed_at") > F.col("b.arrived_at"))
    return earlier.join(later, ["contract_id", "bucket"]).where(
        first & meets & (F.col("a.proposal_id") != F.col("b.proposal_id"))).select(
        "contract_id", F.least("a.proposal_id", "b.proposal_id").alias("proposal_id"),
        F.greatest("a.proposal_id", "b.proposal_id").alias("other_proposal_id"), F.col("b.arrived_at").alias("overlap_from"),
        F.least("a.closed_at", "b.closed_at").alias("overlap_to")).distinct()
