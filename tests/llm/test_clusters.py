"""Vector clusters over vectors made up for the tests, against plain k-means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from starmart.llm.clusters import assign, centroid_digest, vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, moved int"


def _plain(rows, k, rounds, width, seed):
    kept = [
        (i, [max(-(1 << 27), min(1 << 27, math.floor(256 * float(x)))) for x in v]) for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for c in range(len(centroids)):
            members = [v for (_, v), n in zip(kept, own, strict=True) if n == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted(
        (i, c, d, sum(e for _, e, n in found if n == c), total, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for i, d, c in found
    )


@pytest.mark.parametrize(("k", "large"), [(7, False), (1, False), (900, False), (5, True)])
def test_equals_plain_k_means(spark, k, large):
    rng = np.random.default_rng(k)
    centres = rng.normal(size=(9, 6))
    vectors = (centres[rng.integers(0, 9, 400)] + rng.normal(size=(400, 6)) * 0.4).astype("float32")
    vectors[20:60] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [math.nan] * 6), (504, [None] * 6), (505, [math.inf] + [0.0] * 5), (506, [0.0] * 6), rows[3]]
    if large:
        rows += [(600 + i, [1e30 * (-1) ** i, 3e4, 0.0, 0.0, 0.0, float(i)]) for i in range(6)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(4)
    got = vector_clusters(table, k=k, rounds=5, width=6, seed=2).withColumn("centroid", centroid_digest())
    assert sorted(map(tuple, got.collect())) == _plain(rows, k, 5, 6, 2)


def test_without_vectors_the_result_is_empty(spark):
    table = spark.createDataFrame([(1, None, "x", 1)], SCHEMA)
    assert vector_clusters(table, k=3, rounds=2, width=6).count() == 0
    assert vector_clusters(table.limit(0), k=3, rounds=2, width=6).count() == 0


def test_only_vectors_with_an_expired_gap_are_scanned():
    vectors = np.array([[0], [4], [100]])
    centroids = np.array([[0], [9], [100]])
    first = assign(vectors, np.full(3, -1), np.zeros(3), centroids, np.zeros(3))
    assert first[0].tolist() == [0, 0, 2]
    # A drift of 1.5 uses up the gap of the vector at 4 alone. The first one stays though a scan would move it.
    moved = np.array([[50], [4], [100]])
    cluster, _, sums = assign(moved, first[0], first[1], centroids, np.array([1.5, 0, 0]))
    assert cluster.tolist() == [0, 0, 2] and not sums.any()
