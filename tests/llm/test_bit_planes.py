"""Clustering by bit planes against plain whole-number k-means."""

import hashlib
import math

import numpy as np
import pytest

from tablesleuth.llm.bit_planes import cluster_vectors, dot_products, packed, unpacked

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds):
    kept = {k: [math.floor(256 * float(np.float32(x))) for x in v] for k, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())
    centroids = [kept[k] for k in ids[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        own = {k: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c)) for k, v in kept.items()}
        if turn < rounds:
            for c in set(own.values()):
                members = [kept[k] for k in kept if own[k] == c]
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return {k: (own[k], far(kept[k], centroids[own[k]])) for k in kept}, centroids


def test_planes_hold_vectors_and_their_products():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-4000, 4000, (50, 64)), rng.integers(-3, 3, (7, 64))
    a, b = packed(left, 13), packed(right, 13)
    assert (unpacked(a) == left).all()
    assert (dot_products(a, b) == left @ right.T).all()


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(k % 5, 0.7, 64).tolist()) for k in range(300)]
    rows += [(400 + k, rows[k][1]) for k in range(30)]  # ties
    rows += [(500, None), (501, []), (502, [1.0] * 63), (503, [1.0] * 63 + [None]), (504, [math.nan] * 64),
             (505, [math.inf] + [0.0] * 63), (506, [0.0] * 65), (507, [-30.0] * 64)]
    expected, centroids = plain(rows, 12, 4)
    found, moved = cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4), 12, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert moved == centroids


def test_few_large_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 64, ""), (None, [2.0] * 64, "")], SCHEMA)
    assert sorted(r["distance"] for r in cluster_vectors(few)[0].collect()) == [0, 0]
    found, centroids = cluster_vectors(few.limit(0))
    assert found.count() == 0 and centroids == []
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "")], SCHEMA))
