"""Connected components of a graph given as links, by alternating star contractions.

Each round replaces a node's links by links to its smallest neighbour: first
for the larger neighbours of every node, then for the smaller ones.  The links
shrink to one star per component in a number of rounds that grows with the
logarithm of the graph, and every step is a join or a grouping with partial
aggregation, so neither a long chain nor a hub gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from periodclose.sources.storage import materialize


def _round(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
    large = large.distinct()
    least = large.groupBy("hi").agg(F.min("lo").alias("m"))
    return large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(
        least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every
    node with a link to another one.  Links with a null end are ignored, as are
    repeated links and those of a node to itself."""
    links = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("hi", "lo").cast("long"))).first()
        if state == seen or state[0] == 0:
            stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            return stars.union(links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        seen, links = state, materialize(_round(links))
