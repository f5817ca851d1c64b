"""Nearest neighbours by a block matrix join.

Query vectors and all vectors are dealt into blocks, and every query block
meets every block once, as one tile of a matrix. A tile's products are taken
over vectors rounded to 8-bit integers. The rounding errors are known, so each
product has an upper and a lower bound; only pairs whose upper bound reaches
the best lower bounds are computed again from the original numbers. Heaps
merge the tiles' best pairs. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from starmart.llm.tables import written

#: Vectors in a block of queries and in a block of candidates, on average.
QUERY_BLOCK = 1024
BLOCK = 4096


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``vectors`` with a block number, and the number of blocks."""
    count = max(1, -(-vectors.count() // size))
    return vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")), count


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale, the length of each rounded vector and of each rounding error."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / scale).astype(np.int8)
    near = whole * scale
    return whole, scale[:, 0], np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def tile_best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query in one tile, without its own: query index, id, score."""
    q8, q_scale, q_size, q_error = _rounded(queries)
    v8, v_scale, v_size, v_error = _rounded(vectors)
    # Products of 8-bit integers stay whole numbers below 2**53 in floating point.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    about = (q8.astype(kind) @ v8.astype(kind).T).astype(np.float64) * q_scale[:, None] * v_scale
    # |q.v - about| <= |rounded q| |error of v| + |error of q| |v|, and a little for floating point.
    slack = q_size[:, None] * v_error + q_error[:, None] * (v_size + v_error)
    slack += 1e-12 * (q_size + q_error)[:, None] * (v_size + v_error)
    own = query_ids[:, None] == ids
    low = np.where(own, -np.inf, about - slack)
    least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(query_ids), -np.inf)
    q, v = np.nonzero((about + slack >= least[:, None]) & ~own)
    score = np.concatenate([(queries[q[i : i + 65536]] * vectors[v[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], ids[v[place < k]], score[place < k]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id, rank, id_col, score``: rank from 1, ties to the smaller
    id, scores in double precision from the original numbers. A query never
    finds rows with its own id. Vectors that are null, empty, all zero, or hold a null or
    non-finite number take no part, nor do null ids or vectors of another
    length than most. Rows repeated with one id count once. Without queries or
    candidates the result is empty.
    """

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        size = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x))
        return (
            rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where("id is not null")
            .where((size > 0) & (size < float("inf")))
            .dropDuplicates(["id"])
        )

    known = usable(vectors)
    width = known.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = width["width"] if width else 0
    known, n_blocks = _blocks(written(known.where(F.size("vector") == width), "vectors"), BLOCK)
    asked, n_asked = _blocks(written(usable(queries).where(F.size("vector") == width), "queries"), QUERY_BLOCK)

    # Each candidate block is sent to every query block, and each query block to every candidate block.
    tile = F.struct("row", "column")
    right = known.withColumnRenamed("block", "column").withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
    left = asked.withColumnRenamed("block", "row").withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        query_ids = a["id"].to_numpy()
        q, ids, score = tile_best(query_ids, np.stack(a["vector"]), b["id"].to_numpy(), np.stack(b["vector"]), k)
        return pd.DataFrame({"query_id": query_ids[q], "id": ids, "score": score})

    best = (
        left.groupBy(tile.alias("tile"))
        .cogroup(right.groupBy(tile.alias("tile")))
        .applyInPandas(run, "query_id long, id long, score double")
    )
    return merged(best, k).withColumnRenamed("id", id_col)


def merged(best: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's rows ``query_id, id, score``, with their rank."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, one, score in zip(batch["query_id"], batch["id"], batch["score"], strict=True):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -one))
            # Rows come sorted by query, so all but the last query are complete.
            yield _ranked({q: heaps.pop(q) for q in list(heaps)[:-1]})
        yield _ranked(heaps)

    return best.repartition("query_id").sortWithinPartitions("query_id").mapInPandas(
        run, "query_id long, rank int, id long, score double"
    )


def _ranked(heaps: dict[int, list[tuple[float, int]]]) -> pd.DataFrame:
    rows = [(q, i + 1, -one, score) for q, heap in heaps.items() for i, (score, one) in enumerate(sorted(heap, reverse=True))]
    return pd.DataFrame(rows, columns=["query_id", "rank", "id", "score"])
