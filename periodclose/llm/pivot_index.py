"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by its nearest reference points in order.  Vectors
that share several of them meet in inverted lists, one list for each
combination of shared points, and only there their similarity is computed.
Long lists are cut into blocks that meet pairwise, so no task holds a whole
list.  A pair that shares more than one list counts in the first only.  Tasks
return link counts and the links of a spanning forest, never all pairs.

Equal vectors are compared once and counted as often as they occur.  The number of
reference points follows the square root of the largest label's rows, so
there are as many more lists as rows and lists keep their length.
"""

from __future__ import annotations

from itertools import combinations
from math import isqrt, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from periodclose.llm.components import connected_components
from periodclose.sources.storage import materialize

LEAST_COSINE = 0.93
PIVOTS, NEAREST, SHARED = 128, 4, 2
SAMPLE = 4096
BLOCK = 1000
SLICE = 1000  # vectors compared with all reference points at a time


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Reference points far from each other: each next one is the vector least
    similar to its nearest point so far."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def index_size(rows: int, pivots: int = PIVOTS, nearest: int = NEAREST, sample: int = SAMPLE) -> tuple[int, int]:
    """Reference points for labels of up to ``rows`` vectors, and how many of them describe
    a vector: one more for every four times the least number of points, as near
    vectors agree on fewer of their nearest points when these lie closer."""
    points = max(pivots, min(isqrt(rows), sample))
    return points, nearest + round(log(points / pivots, 4))


def list_keys(vectors: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST, shared: int = SHARED) -> np.ndarray:
    """The inverted lists of each vector: one for every ``shared`` of its ``nearest``
    reference points, sorted."""
    nearest = min(nearest, len(pivots))
    order = np.concatenate([np.argpartition(-(vectors[i:i + SLICE] @ pivots.T), nearest - 1, axis=1)[:, :nearest]
                            for i in range(0, len(vectors), SLICE)])
    order.sort(axis=1)
    keys = [sum(order[:, c] * len(pivots) ** i for i, c in enumerate(cols))
            for cols in combinations(range(nearest), min(shared, nearest))]
    return np.sort(np.stack(keys, axis=1), axis=1).astype(np.int64)


def _block_links(left: pd.DataFrame, right: pd.DataFrame, key: int, least: float):
    """Linked pairs of two blocks whose first common list is ``key``, as positions."""
    a, b = np.stack(left["unit"].to_numpy()), np.stack(right["unit"].to_numpy())
    i, j = np.nonzero(a @ b.T >= least)
    if left is right:
        i, j = i[i < j], j[i < j]
    if len(i):
        mine, other = np.stack(left["keys"].to_numpy())[i], np.stack(right["keys"].to_numpy())[j]
        common = np.where((mine[:, :, None] == other[:, None, :]).any(axis=2), mine, np.iinfo(np.int64).max)
        first = common.min(axis=1) == key
        i, j = i[first], j[first]
    return i, j


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least: float = LEAST_COSINE, pivots: int = PIVOTS,
                           nearest: int = NEAREST, shared: int = SHARED, sample: int = SAMPLE) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other rows of its label with a
    cosine of at least ``least``), ``component_id`` (smallest id that links reach,
    its own included) and ``kept``, whether that is its own id.

    ``pivots`` and ``nearest`` are the least numbers of reference points and of those
    that describe a vector (see ``index_size``).  Reference points come from at most
    ``sample`` rows; every row is indexed.
    Rows without label, and vectors that are null, empty, zero or hold a null or
    non-finite component, have no links.  Vectors of different length never link.
    """
    size = F.size(vector_col)
    values = F.transform(vector_col, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                                      F.col(label_col).alias("label"), size.alias("size"),
                                      norm.alias("norm"), values.alias("values")))
    usable = F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf")) & ~F.isnan("norm")
    same = ["label", "size", "values"]
    distinct = materialize(rows.where(usable).groupBy(*same).agg(
        F.min("row").alias("row"), F.count("*").alias("copies"), F.first("norm").alias("norm")))
    units = distinct.select("row", "label", "size", "copies", F.transform("values", lambda x: x / F.col("norm")).alias("unit"))
    most = distinct.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    pivots, nearest = index_size(most, pivots, nearest, sample)
    picked = units.orderBy(F.xxhash64("row")).limit(sample).select("size", "unit").toPandas()
    points = {int(n): choose_pivots(np.stack(part["unit"].to_numpy()), pivots) for n, part in picked.groupby("size")}

    @F.pandas_udf("array<long>")
    def keys_of(unit: pd.Series) -> pd.Series:
        out = pd.Series([np.zeros(1, np.int64)] * len(unit), index=unit.index, dtype=object)
        for length, part in unit.groupby(unit.map(len)):
            if length in points:
                found = list_keys(np.stack(part.to_numpy()), points[length], nearest, shared)
                out[part.index] = pd.Series(list(found), index=part.index, dtype=object)
        return out

    listed = materialize(units.withColumn("keys", keys_of("unit"))).withColumn("key", F.explode("keys"))
    group = ["label", "size", "key"]
    lists = listed.groupBy(*group).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    # Each row goes to the meetings of its block with itself and with every other block.
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    meetings = listed.join(lists.drop("count"), group).withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}) \
        .select(*group, "first", "second", "block", "row", "copies", "unit", "keys")
    places = [*group, "first", "second"]

    def links(frames):
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = (frame[places] == frame[places].iloc[-1]).all(axis=1) if len(frame) else None
            if last is None:
                continue
            rest, frame = frame[last], frame[~last]
            yield from _meet(frame)
        if rest is not None:
            yield from _meet(rest)

    def _meet(frame):
        counted, weights, joined = [], [], []
        for (_, _, key, first, second), part in frame.groupby(places, sort=False):
            left, right = part[part["block"] == first], part[part["block"] == second]
            left = right if first == second else left
            if len(left) and len(right) and len(part) > 1:
                i, j = _block_links(left, right, key, least)
                if len(i):
                    a, b = left["row"].to_numpy()[i], right["row"].to_numpy()[j]
                    counted.append(np.concatenate([a, b]))
                    weights.append(np.concatenate([right["copies"].to_numpy()[j], left["copies"].to_numpy()[i]]))
                    joined.append(_forest(a, b))
        if counted:
            row, place = np.unique(np.concatenate(counted), return_inverse=True)
            count = np.bincount(place, np.concatenate(weights)).astype(np.int64)
            yield pd.DataFrame({"a": row, "b": row, "n": count})
            pairs = np.concatenate(joined)
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "n": 0})

    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism,
                int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = materialize(meetings.repartition(tasks, *places).sortWithinPartitions(*places)
                        .mapInPandas(links, "a long, b long, n long"))
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "first")
    groups = connected_components(found.where("a != b"), "a", "b").withColumnRenamed("node", "first")
    firsts = distinct.withColumnRenamed("row", "first").join(counts, "first", "left").join(groups, "first", "left") \
        .select(*same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first").alias("component"))
    known = rows.where(usable).join(firsts, same).select("id", "n_links", "component").unionByName(
        rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).alias("n_links"), F.col("row").alias("component")))
    least_ids = known.groupBy("component").agg(F.min("id").alias("component_id"))
    return known.join(least_ids, "component").select(
        F.col("id").alias(id_col), F.col("n_links").cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links that connect the same rows as the given ones, at most one a row."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = flat[:len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            break
        label = new
    rest = label != np.arange(len(nodes))
    return np.stack([nodes[rest], nodes[label[rest]]], axis=1)
