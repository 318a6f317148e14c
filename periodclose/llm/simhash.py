"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles.  Two fingerprints that differ in at most ``max_bits``
bits differ in at most one bit within one of ``max_bits // 2 + 1`` segments.
So every fingerprint looks up, per segment, its own value and the values one
bit away in a table of segment values, and the complete distance is verified
on what it finds.  Equal fingerprints count once throughout; only differing
ones are paired, and groups are the connected components of the links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from periodclose.llm.common import text_or_empty
from periodclose.llm.components import connected_components
from periodclose.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
_BLOCK = 1 << 16


def shingles(text: str, n: int) -> list[bytes]:
    """Runs of ``n`` words, repeats included; a shorter text is one shingle.
    Words end at ASCII white space, and A-Z are lower-cased."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if len(words) < n:
        return [b" ".join(words)] if words else []
    return [b" ".join(run) for run in zip(*(words[i:] for i in range(n)), strict=False)]


def fingerprint(text: str, n: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Signed 64-bit SimHash; 0 for a text without words."""
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in shingles(text, n)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        octets = hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, n: int = SHINGLE_WORDS, seed: int = SEED) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, n, seed) for t in texts], dtype="int64")

    return simhash(text)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values of ``fingerprint`` that differ in
    1 to ``max_bits`` bits.

    Of two values one bit apart exactly one has that bit unset, so it is enough
    to look up values with one unset bit set.
    """
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    distinct = prints.select("fingerprint").distinct()
    parts = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(lo).alias("first"), F.lit(hi - 1).alias("last"),
                               F.lit(_signed(((1 << hi) - 1) ^ ((1 << lo) - 1))).alias("mask"))
                      for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))])
    segment = distinct.select("fingerprint", F.inline(parts))
    value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    table = segment.select(F.col("fingerprint").alias("b"), "segment", value.alias("value"))
    ball = segment.withColumn("flip", F.explode(F.expr(
        "concat(array(0L), transform(sequence(first, last), i -> shiftleft(1L, i)))")))
    probes = ball.where("fingerprint & flip = 0").select(
        F.col("fingerprint").alias("a"), "segment", value.bitwiseXOR(F.col("flip")).alias("value"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return probes.join(table, ["segment", "value"]).where((F.col("a") != F.col("b")) & (distance <= max_bits)) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
             seed: int = SEED, **more: Column) -> DataFrame:
    """id, fingerprint and ``more`` of each row, its group (``component``) and the group's smallest id."""
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint_column(
        text_or_empty(text_col), shingle_words, seed).alias("fingerprint"), *[c.alias(name) for name, c in more.items()]))
    groups = connected_components(fingerprint_links(prints, max_bits), "a", "b")
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")) \
        .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    ids = smallest.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return prints.join(smallest.select("fingerprint", "component").join(ids, "component"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (signed 64 bits) and
    ``component_id``, the smallest id that links of at most ``max_bits``
    differing bits reach, its own included.

    Null and empty texts have fingerprint 0 and link like others.  Rows may
    repeat; a row without id gets the smallest id of its group, or null where
    the group has none.  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits, seed).select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` with one document per group of near-duplicates: the
    one with the smallest id, once if its rows repeat.  Different texts that share
    an id are different documents.  Rows without id stay, as nothing names them in
    a group."""
    text_hash = F.md5(text_or_empty(text_col))
    kept = _grouped(docs, id_col, text_col, **settings, text_hash=text_hash).where("id = component_id") \
        .groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("kept")) \
        .select(F.col("kept.id").alias(id_col), F.col("kept.text_hash").alias("_text_hash"))
    named = docs.withColumn("_text_hash", text_hash).join(kept, [id_col, "_text_hash"], "left_semi")
    return named.dropDuplicates([id_col, "_text_hash"]).select(*docs.columns).union(docs.where(F.col(id_col).isNull()))
