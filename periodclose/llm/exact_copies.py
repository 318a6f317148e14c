"""Exact duplicates, with the most copied texts settled before any shuffle.

Each text is reduced to the SHA-256 digest of its normalised form.  A copied
notice or an empty text may make up a large share of a corpus, and all its rows
would meet in one task.  So a Misra-Gries count (the sketch behind Spark's
``approx_top_k``) first finds every digest above a small share of the rows.  Their
exact sizes and the rows that stay are broadcast, and settle these groups where the
rows are.  The other digests, none of them frequent, are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from periodclose.llm.common import text_or_empty
from periodclose.sources.storage import materialize

COUNTERS = 10_000  # of the sketch, and digests broadcast at most; it finds those above some 6 / COUNTERS of the rows
_GROUPS = 256  # of tasks whose sketches are merged first, so that no task merges all


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """Short hashes, at most ``counters``, among them those of all frequent digests."""
    sketch = lambda f, c: F.expr(f"{f}({c}, {counters})").alias("sketch")
    parts = rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(_GROUPS)).alias("tasks")).agg(sketch("approx_top_k_accumulate", "xxhash64(digest)"))
    whole = parts.groupBy(F.lit("all")).agg(sketch("approx_top_k_combine", "sketch"))
    top = whole.select(F.expr(f"approx_top_k_estimate(sketch, {counters})").alias("top"))
    return top.select(F.explode("top.item").alias("hash"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the row that stays of all
    with the same text), ``group_size``, ``kept`` and ``text_sha256``.

    The smallest id stays; a null id counts as greater than any other.  Where an id
    repeats, one of its rows stays.  A null text counts as empty, and empty texts
    are equal.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.sha2(normalised(text_or_empty(text_col)), 256).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")))
    place = F.struct(F.col("id").isNull().alias("unknown"), "id", "row")
    size, first = F.count(F.lit(1)), F.min(place)
    suspects = frequent_digests(rows, counters)
    winners = materialize(rows.join(F.broadcast(suspects), F.xxhash64("digest") == F.col("hash"), "left_semi")
                          .groupBy("digest").agg(size.alias("size"), first.alias("first")))
    settled = rows.join(F.broadcast(winners), "digest").select("id", "digest", "row", "size", "first")
    same_text = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "id", "digest", "row", size.over(same_text).alias("size"), first.over(same_text).alias("first"))
    return settled.union(others).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))
