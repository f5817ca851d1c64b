"""K-means clusters that rescan only the vectors whose cluster may have changed.

Each vector keeps a bound: how much farther its second nearest centroid was
than its nearest when it was last scanned. Moving centroids use this gap up.
Each cluster has a heap of its vectors, ordered by the total drift at which
their gap expires, so a round pops the expired ones from the top and leaves all
others untouched. Popped vectors are compared with every centroid again.

Vectors and centroids are whole numbers and distances are exact, so results do
not depend on how the vectors are dealt to tasks. Bounds are kept in floating
point, a little on the safe side.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.tables import written

#: Largest size of a component after scaling; squared distances then fit in 64 bits.
LARGEST = 1 << 27
#: Part of a distance that floating point may get wrong, with room to spare.
SLACK = 1e-9

_STATE = "vector array<int>, cluster int, expires double, distance long, moved array<long>"


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    largest = max((int(np.abs(x).max()) for x in (vectors, centroids) if x.size), default=0)
    # Whole numbers below 2**53 are exact in floating point, where products are much faster.
    kind = np.float64 if 4 * largest**2 * centroids.shape[1] < 1 << 53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _expired(cluster: np.ndarray, expires: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """The vectors whose gap their cluster's drift has used up, popped from the clusters' heaps."""
    popped = []
    order = np.argsort(cluster, kind="stable")
    ends = np.searchsorted(cluster[order], np.arange(len(drift) + 1))
    for c, spent in enumerate(drift):
        members = order[ends[c] : ends[c + 1]]
        heap = list(zip(expires[members].tolist(), members.tolist(), strict=True))
        heapq.heapify(heap)
        while heap and heap[0][0] <= spent:
            popped.append(heapq.heappop(heap)[1])
    return np.sort(np.array(popped, np.int64))


def assign(
    vectors: np.ndarray, cluster: np.ndarray, expires: np.ndarray, centroids: np.ndarray, drift: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New clusters and bounds, and how each cluster's sums and count change.

    ``cluster`` is -1 for vectors that have none yet. ``drift`` is how far each
    cluster's bounds have been used up since the first round.
    """
    k = len(centroids)
    scan = np.concatenate([np.flatnonzero(cluster < 0), _expired(cluster, expires, drift)])
    before, cluster, expires = cluster[scan], cluster.copy(), expires.copy()
    squared = _squared(vectors[scan], centroids)
    near = squared.argmin(axis=1)
    least = np.sqrt(squared[np.arange(len(scan)), near])
    squared[np.arange(len(scan)), near] = np.iinfo(np.int64).max
    second = np.sqrt(squared.min(axis=1)) if k > 1 else np.full(len(scan), np.inf)
    cluster[scan] = near
    expires[scan] = (second - least - SLACK * (second + least + 1) if k > 1 else second) + drift[near]
    moved = np.zeros((k, vectors.shape[1] + 1), np.int64)
    change = np.flatnonzero(near != before)
    counted = np.column_stack([vectors[scan[change]], np.ones(len(change), np.int64)]).astype(np.int64)
    np.add.at(moved, near[change], counted)
    old = before[change] >= 0
    np.subtract.at(moved, before[change][old], counted[old])
    return cluster, expires, moved


def _round(state: DataFrame, kind: str, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``state`` after one assignment. One row of each batch carries the changes of the clusters' sums in ``moved``."""
    sent = state.sparkSession.sparkContext.broadcast((centroids, drift))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, drift = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            old = (batch.column(c).to_numpy() for c in ("cluster", "expires"))
            cluster, expires, moved = assign(vectors, *old, centroids, drift)
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            sums = pa.array([moved.ravel()] + [None] * (batch.num_rows - 1), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cluster.astype(np.int32)), pa.array(expires), pa.array(distance), sums],
                ["id", "vector", "cluster", "expires", "distance", "moved"],
            )

    return written(state.select("id", "vector", "cluster", "expires").mapInArrow(run, f"id {kind}, {_STATE}"), "cluster_round")


def _whole_numbers(vector: Column, scale: int) -> Column:
    bound = F.lit(float(LARGEST))
    return F.transform(vector, lambda x: F.greatest(-bound, F.least(bound, F.floor(x.cast("double") * scale).cast("double"))).cast("int"))


def vector_clusters(
    vectors: DataFrame, k: int, rounds: int, width: int, scale: int = 256, seed: int = 0,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of k-means, by squared Euclidean distance.

    Vectors with exactly ``width`` components, none null or non-finite, take
    part, each component ``x`` as ``floor(scale * x)`` (at most LARGEST in size). The
    ``k`` vectors with the smallest SHA-256 of ``seed:id`` are the first
    centroids, in this order; with fewer vectors there are fewer clusters. A
    round assigns every vector to its nearest centroid (ties: the smaller
    number), then moves each centroid to the floor of its vectors' mean; one without
    vectors stays. At last, vectors are assigned once more.

    Returns ``id_col, cluster, distance, cluster_inertia, inertia, centroid``:
    the distance is squared, inertia is its sum, ``centroid`` has whole numbers.
    Rows with one id each count, and rows without an id are never first
    centroids unless there are too few others. Without vectors that take part, the result is empty.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    sound = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where((F.size(vector_col) == width) & sound).select(F.col(id_col).alias("id"), _whole_numbers(F.col(vector_col), scale).alias("vector"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(rank.asc_nulls_last(), "id", "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), width)
    if not len(first):
        return spark.createDataFrame([], f"{id_col} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")

    state = kept.withColumn("cluster", F.lit(-1)).withColumn("expires", F.lit(0.0))
    drift, totals = np.zeros(len(first)), np.zeros((len(first), width + 1), np.int64)
    for _ in range(rounds):
        state = _round(state, kind, centroids, drift)
        changes = state.where("moved is not null").select(F.posexplode("moved").alias("at", "change"))
        # One number for each component of each centroid.
        for at, change in changes.groupBy("at").agg(F.sum("change")).collect():
            totals.flat[at] += change
        counts = totals[:, -1:]
        means = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)
        steps = np.sqrt((((means - centroids) ** 2).sum(axis=1)).astype(float)) * (1 + SLACK)
        # A gap shrinks by the way of its own centroid and by the longest way of another.
        others = [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        centroids, drift = means, drift + steps + others
    state = _round(state, kind, centroids, drift)

    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    rows = [(c, inertia[c], total, centroids[c].tolist()) for c in sorted(inertia)]
    told = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return state.select(F.col("id").alias(id_col), "cluster", "distance").join(F.broadcast(told), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def centroid_digest(centroid: str = "centroid") -> Column:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ",").cast("binary"), 256)

