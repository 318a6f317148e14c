"""Clusters of vectors by exact integer arithmetic on bit planes.

Components become integers.  Bit i of all 64 components of a vector is one
64-bit number, its plane i, and a vector is a handful of planes.  The dot product
of two vectors is the sum over all pairs of their planes of the number of bits
set in both, weighted by the places of the planes (the last one, the sign, counts
negative).  So distances are exact, and the result does not depend on how the
vectors are dealt out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from periodclose.sources.storage import materialize

WIDTH = 64  # components of a vector
SCALE = 256
LARGEST = 1 << 27  # of a component; squared distances then fit 64 bits
_BLOCK = 1024  # vectors compared at once


def to_planes(components: np.ndarray, bits: int) -> np.ndarray:
    """Rows of ``bits`` planes from rows of integer components in two's complement."""
    planes = [np.packbits((components >> i & 1).astype(np.uint8), axis=1, bitorder="little") for i in range(bits)]
    return np.stack(planes, axis=1).view("<u8")[..., 0]


def to_bits(plane: np.ndarray) -> np.ndarray:
    """The 64 bits of each number, one a component."""
    return np.unpackbits(np.ascontiguousarray(plane).view(np.uint8).reshape(len(plane), 8), axis=1, bitorder="little")


def weights(bits: int) -> list[int]:
    return [1 << i for i in range(bits - 1)] + [-(1 << (bits - 1))]


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot product of every row of ``planes`` with every row of ``others``."""
    total = np.zeros((len(planes), len(others)), np.int64)
    for mine, left in zip(planes.T, weights(planes.shape[1]), strict=True):
        for theirs, right in zip(others.T, weights(others.shape[1]), strict=True):
            total += np.bitwise_count(mine[:, None] & theirs) * np.int64(left * right)
    return total


def nearest(planes: np.ndarray, norms: np.ndarray, centroids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smallest) and the squared distance to it."""
    others, squares = to_planes(centroids, bits), (centroids * centroids).sum(axis=1)
    cluster, distance = np.empty(len(planes), np.int32), np.empty(len(planes), np.int64)
    for i in range(0, len(planes), _BLOCK):
        part = slice(i, i + _BLOCK)
        far = norms[part, None] + squares - 2 * dot_products(planes[part], others)
        cluster[part] = far.argmin(axis=1)
        distance[part] = far.min(axis=1)
    return cluster, distance


def _arrays(batch: pa.RecordBatch, bits: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(-1, bits)
    return planes, batch.column("norm").to_numpy()


def _pack(bits: int):
    def pack(batches):
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.floor(SCALE * values).astype(np.int64).reshape(-1, WIDTH)
            planes = [row.tobytes() for row in to_planes(whole, bits)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(planes, pa.binary()), pa.array((whole * whole).sum(axis=1))],
                                             names=["id", "planes", "norm"])
    return pack


def _sums(centroids: np.ndarray, bits: int):
    """Size and component sums of each cluster in a task, from the bits set in each plane."""
    def add_up(batches):
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), WIDTH), np.int64)
        for batch in batches:
            planes, norms = _arrays(batch, bits)
            if not len(planes):
                continue
            cluster, _ = nearest(planes, norms, centroids, bits)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sizes += np.bincount(cluster, minlength=len(centroids))
            for plane, weight in zip(planes[order].T, weights(bits), strict=True):
                sums[found] += weight * np.add.reduceat(to_bits(plane), first, axis=0, dtype=np.int64)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "size", "sums"])
    return add_up


def _assign(centroids: np.ndarray, bits: int):
    def assign(batches):
        for batch in batches:
            cluster, distance = nearest(*_arrays(batch, bits), centroids, bits)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster), pa.array(distance)],
                                             names=["id", "cluster", "distance"])
    return assign


def _moved(packed: DataFrame, centroids: np.ndarray, bits: int) -> np.ndarray:
    """Each centroid as the rounded-down mean of its vectors; one without vectors stays."""
    parts = packed.mapInArrow(_sums(centroids, bits), "cluster int, size long, sums array<long>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    totals = parts.select("cluster", "size", F.posexplode("sums").alias("place", "total")) \
        .groupBy("cluster", "place").agg(exact("size"), exact("total"))
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid and component
        moved[row["cluster"], row["place"]] = int(row["total"]) // int(row["size"])
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Cluster of each vector: its id, ``cluster``, squared ``distance`` to the centroid,
    the sum of these over the cluster (``cluster_inertia``) and over all vectors
    (``inertia``), and a digest of the centroid.  Components count as floor(256 * x).

    The first centroids are the vectors whose ids have the smallest hashes; fewer
    vectors than ``clusters`` give fewer clusters.  Left out are vectors that are
    null or have other than 64 components, one that is null or not finite, or one
    from 2 ** 19 on, whose distances pass 64 bits.  Repeated rows count each.
    Vectors without an id are no first centroids.  A sum that passes 64 bits is null.
    """
    vector = F.col(vector_col)
    known = vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        (F.size(vector) == WIDTH) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST // SCALE)))
    largest = known.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0.0
    bits = math.ceil(SCALE * largest).bit_length() + 1
    id_type = known.schema["id"].dataType.simpleString()
    packed = materialize(known.mapInArrow(_pack(bits), f"id {id_type}, planes binary, norm long"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.where(F.col("id").isNotNull()).orderBy(order, "planes").limit(clusters).collect()
    planes = np.frombuffer(b"".join(bytes(row["planes"]) for row in first), "<u8").reshape(-1, bits)
    centroids = sum(weight * to_bits(plane).astype(np.int64) for plane, weight in zip(planes.T, weights(bits), strict=True))
    assigned_type = f"id {id_type}, cluster int, distance long"
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(packed, centroids, bits)
        assigned = materialize(packed.mapInArrow(_assign(centroids, bits), assigned_type))
    else:
        assigned = vectors.sparkSession.createDataFrame([], assigned_type)
    sums = {row["cluster"]: int(row["total"]) for row in
            assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    table = [(number, fits(total), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
             for number, total in sums.items()]
    named = vectors.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select(  # one row per cluster
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
