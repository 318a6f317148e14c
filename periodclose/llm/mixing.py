"""Mix sources to target weights by temperature.

The token shares of the sources are raised to an exponent from 0 (equal
weights) to 1 (as they are) and normalised.  Bisection finds the exponent that
meets a target entropy of the weights, or the limit on how often the documents
of one source repeat against those of another.  The weights become whole and
partial passes over each source.  A partial pass takes the source's blocks in
a random order until its token budget is met, and only the last block in part,
so no source is ever sorted or summed up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from periodclose.llm.common import free_name, text_or_empty
from periodclose.sources.storage import materialize

BLOCKS = 1000  # of each source
MAX_REPEATS = 2.0
BROADCAST_ROWS = 200_000  # of the table of blocks, some 60 bytes each
PLAN = ("mix_tokens", "mix_weight", "mix_copies", "mix_block")
_CUTS, _STEPS = 16, 6


def token_count(text: Column) -> Column:
    """Four bytes a token, an estimate that also holds for texts without blanks; at least 1."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(text) / 4)).cast("long")


def find_exponent(totals: DataFrame, max_repeats: float | None = MAX_REPEATS,
                  target_entropy: float | None = None) -> float:
    """Exponent for the ``tokens`` of each source (one row each): with a target
    entropy (in nats) the one whose weights have it, else the smallest whose
    most repeated source has at most ``max_repeats`` times the passes of the
    least repeated one.  Targets out of reach give the nearest end, 0 or 1.

    Each step looks at several points of the interval at once, so it takes few
    jobs; sources are never collected, only their sums."""
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        points = [low + (high - low) * i / _CUTS for i in range(1, _CUTS)]
        if target_entropy is None:
            spread = [F.max(p) / F.min(p) for p in (F.pow("tokens", F.lit(x - 1)) for x in points)]
            enough = [v is None or v <= max_repeats for v in totals.agg(*spread).first()]
        else:
            # With weights w = p / sum(p), the entropy is log(sum(p)) - sum(p log p) / sum(p).
            powers = [F.pow("tokens", F.lit(x)) for x in points]
            sums = totals.agg(*[F.log(F.sum(p)) - F.sum(p * F.log(p)) / F.sum(p) for p in powers]).first()
            enough = [v is None or v <= target_entropy for v in sums]
        first = enough.index(True) if any(enough) else len(points)
        low, high = ([low, *points][first], [*points, high][first])
    return high


def _planned(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
             max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None,
             budget_tokens: int | None = None, seed: int = 1) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, so that no name of its columns can
    clash, beside what the mix says of it."""
    chance = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    known = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(source_col).cast("string"), F.lit("\0")).alias("_source"),
                        chance.alias("_chance"), F.pmod(chance, F.lit(BLOCKS)).alias("_block"),
                        token_count(text_or_empty(text_col)).alias("mix_tokens"))
    rows = materialize(known.select("_source", "_chance", "_block", "mix_tokens"))
    sizes = materialize(rows.groupBy("_source", "_block").agg(F.sum("mix_tokens").alias("block_tokens")))
    totals = materialize(sizes.groupBy("_source").agg(F.sum("block_tokens").alias("tokens")))
    powers = totals.withColumn("power", F.pow("tokens", F.lit(find_exponent(totals, max_repeats, target_entropy))))
    top = powers.agg(F.sum("power").alias("power"), F.max(F.col("tokens") / F.col("power")).alias("least")).first()
    total_power = top["power"] or 1.0
    budget = total_power * (top["least"] or 0.0) if budget_tokens is None else float(budget_tokens)
    weight = F.col("power") / F.lit(total_power)
    passes = F.round(weight * F.lit(budget) / F.col("tokens"), 9)
    plan = powers.select("_source", weight.alias("mix_weight"), F.floor(passes).cast("int").alias("whole"),
                         ((passes - F.floor(passes)) * F.col("tokens")).alias("rest"))
    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 1), "_block"), "_block")
    blocks = sizes.join(plan, "_source") \
        .withColumn("room", F.col("rest") - F.sum("block_tokens").over(order) + F.col("block_tokens")) \
        .withColumn("mix_block", F.row_number().over(order))
    blocks = materialize(blocks.drop("rest"))
    # The block that has less room than tokens gives rows in random order up to its room.
    cut = rows.join(_bounded(blocks.where("room > 0 AND room < block_tokens").select("_source", "_block", "room")),
                    ["_source", "_block"])
    filled = F.sum("mix_tokens").over(Window.partitionBy("_source", "_block").orderBy("_chance"))
    limits = cut.withColumn("filled", filled).where("filled <= room").groupBy("_source", "_block") \
        .agg(F.max("_chance").alias("limit"))
    last = F.when(F.col("room") >= F.col("block_tokens"), F.lit((1 << 63) - 1)).otherwise(F.col("limit"))
    blocks = materialize(blocks.join(limits, ["_source", "_block"], "left").select(
        "_source", "_block", "mix_weight", "mix_block", "whole", last.alias("last")))
    extra = F.coalesce(F.col("_chance") <= F.col("last"), F.lit(False)).cast("int")
    return known.join(_bounded(blocks), ["_source", "_block"]).withColumn("mix_copies", F.col("whole") + extra) \
        .select("row", *PLAN)


def mixing_plan(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with ``mix_tokens``, ``mix_weight`` of the source, ``mix_copies`` (how often
    the mix takes the row; 0: not at all) and ``mix_block``, the place of the
    row's block in the order in which the source is read.

    ``settings`` are ``max_repeats`` or ``target_entropy``, ``budget_tokens``, ``seed``
    and the names of the columns.  Without ``budget_tokens`` the mix is as large as
    it takes for every document to be in it at least once.  Null sources count
    as one source of their own; empty texts count one token; repeated rows are
    taken alike.  Where ``docs`` has a column of such a name, the new one gets an
    underscore.
    """
    return _planned(docs, **settings).select("row.*", *[F.col(c).alias(free_name(docs, c)) for c in PLAN])


def _bounded(blocks: DataFrame) -> DataFrame:
    """Broadcast the table of blocks while it is small.  Beyond that it is joined by
    source and block, which deals even one large source over all tasks."""
    return F.broadcast(blocks) if blocks.count() <= BROADCAST_ROWS else blocks


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies")))
    return _planned(docs, **settings).where("mix_copies > 0").select("row", copies).select("row.*")
