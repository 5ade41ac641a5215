"""Exact k-means on vectors of 64 whole numbers, by bit planes.

Bit k of all 64 components of a vector makes one 64-bit word, its plane k. The dot
product of two vectors is the sum, over all pairs of their planes, of the number of
common bits times the weights of both planes. So distances are exact, and a vector
takes 8 bytes a plane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesleuth.llm.storage import stored

WIDTH = 64
MOST_PLANES = 28  # squared distances then fit into 64 bits
ROWS = 2000  # vectors compared at once


def plane_weights(planes: int) -> np.ndarray:
    """Value of a bit in each plane; the last one holds the sign (two's complement)."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def packed(values: np.ndarray, planes: int) -> np.ndarray:
    """Planes (one row per vector) of vectors of whole numbers."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def unpacked(words: np.ndarray) -> np.ndarray:
    """The vectors whose planes are ``words``."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(*words.shape, 8), axis=2, bitorder="little")
    return np.einsum("npk,p->nk", bits, plane_weights(words.shape[1]))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot product of every vector of ``left`` with every one of ``right``, both given as planes."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), np.int64)
    for i, w in enumerate(weights):
        for j, v in enumerate(weights):
            total += np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64) * (w * v)
    return total


def nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equally near ones) and the squared distance, for every vector."""
    cluster, distance = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    own = (unpacked(centroids) ** 2).sum(axis=1)
    for k in range(0, len(words), ROWS):
        part = words[k:k + ROWS]
        # the vector's own square is the same for all centroids
        apart = own - 2 * dot_products(part, centroids)
        best = apart.argmin(axis=1)
        cluster[k:k + ROWS] = best
        distance[k:k + ROWS] = apart[np.arange(len(part)), best] + (unpacked(part) ** 2).sum(axis=1)
    return cluster, distance


def _words(column: pa.Array, planes: int) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def _planes_of(vectors: DataFrame, scale: float) -> tuple[DataFrame, int]:
    """``vec_id`` and ``planes`` of all usable vectors, and the number of planes."""
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x")).where(
        (F.size("x") == WIDTH) & F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    whole = usable.select("vec_id", F.transform("x", lambda v: F.floor(v * scale)).alias("x"))
    low, high = whole.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    planes = max((~low if low < 0 else low).bit_length(), (~high if high < 0 else high).bit_length()) + 1 if low is not None else 1
    if planes > MOST_PLANES:
        raise ValueError(f"scaled components from {low} to {high} are too large for exact distances")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = packed(batch["x"].flatten().to_numpy().reshape(-1, WIDTH), planes).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * planes, pa.array(words.ravel()))
            yield pa.record_batch([batch["vec_id"], lists], ["vec_id", "planes"])

    kind = dict(vectors.dtypes)["vec_id"]
    return stored(whole.mapInArrow(pack, f"vec_id {kind}, planes array<long>")), planes


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: float = 256.0,
                    salt: str = "2") -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector, and the centroids.

    Components of ``embedding`` are multiplied by ``scale`` and rounded down. Vectors
    that don't have exactly 64 finite components are left out. The start is the vectors
    whose ``salt``:``vec_id`` has the smallest SHA-256 (those without an id last, equal ones by content); with
    fewer vectors than ``clusters`` there are fewer centroids. Every round
    moves each centroid to the mean of its vectors, rounded down; one without
    vectors stays. Tasks send one sum per centroid, whatever the number of vectors.
    An empty table gives no rows and no centroids.
    """
    words, planes = _planes_of(vectors, scale)
    draw = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    start = words.orderBy(draw.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = unpacked(np.array([r["planes"] for r in start], np.int64).reshape(-1, planes).view(np.uint64))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = packed(centroids, planes)
        count, total = np.zeros(len(known), np.int64), np.zeros((len(known), WIDTH), np.int64)
        for batch in batches:
            own = _words(batch["planes"], planes)
            cluster, _ = nearest(own, known)
            count += np.bincount(cluster, minlength=len(known))
            np.add.at(total, cluster, unpacked(own))
        used = np.flatnonzero(count)
        sums = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * WIDTH, pa.array(total[used].ravel()))
        yield pa.record_batch([pa.array(used), pa.array(count[used]), sums], ["cluster", "n", "total"])

    for _ in range(rounds if len(centroids) else 0):
        sums = words.select("planes").mapInArrow(add, "cluster long, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), *[F.sum(F.col("total")[k]).alias(str(k)) for k in range(WIDTH)]).collect()
        centroids = centroids.copy()
        for row in sums:
            centroids[row["cluster"]] = [row[str(k)] // row["n"] for k in range(WIDTH)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = packed(centroids, planes)
        for batch in batches:
            cluster, distance = nearest(_words(batch["planes"], planes), known)
            yield pa.record_batch([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  ["vec_id", "cluster", "distance"])

    kind = dict(vectors.dtypes)["vec_id"]
    return words.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids.tolist()
