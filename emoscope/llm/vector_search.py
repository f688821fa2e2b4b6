"""Exact top-k inner products by the threshold algorithm.

A task holds a block of vectors as sorted lists, one per dimension. For a query
it reads all lists at once, from the end where their products with the query
are largest, and scores each vector it meets. What the lists show at the
current depth bounds the score of every vector not met yet; once the k-th best
score is above that bound, the answer is complete.

Queries come in groups of about ``QUERIES_TOGETHER``, which is what is sent to
every task; each group is searched against all blocks, and only the k best of a
block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_TOGETHER = 4096
BLOCK_VECTORS = 8192
FIRST_DEPTH = 16
#: Inner products below this are exact in double precision.
EXACT = float(1 << 53)


def quantised(vectors: pa.Array, scale: float, width: int = 0) -> np.ndarray:
    """floor(scale * x) of each component as whole numbers; short vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    width = max(width, int(lengths.max(initial=0)))
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


class SortedLists:
    """A block of vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.exact = ids, vectors
        largest = float(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(np.float64) if largest ** 2 * max(1, vectors.shape[1]) < EXACT else vectors
        rising = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self._order = np.stack([rising, rising[:, ::-1]])
        self._value = np.take_along_axis(np.broadcast_to(self.vectors.T, self._order.shape), self._order, axis=2)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k vectors with the largest product, without the query's own id."""
        query = query.astype(self.vectors.dtype)
        used = np.flatnonzero(query)
        end = (query[used] > 0).astype(np.int64)
        met = self.ids == query_id
        found, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        depth, step, n = 0, FIRST_DEPTH, len(self.ids)
        while depth < n:
            now = min(n, depth + step)
            fresh = np.zeros(n, bool)
            if len(used):
                fresh[self._order[end, used, depth:now]] = True
            else:
                fresh[:] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh)
            found, scores = np.r_[found, new], np.r_[scores, self.vectors[new] @ query]
            if len(found) > k:
                least = np.partition(scores, len(scores) - k)[len(scores) - k]
                found, scores = found[scores >= least], scores[scores >= least]
                if least > self._value[end, used, now - 1] @ query[used]:
                    break
            depth, step = now, 2 * step
        order = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[order]], scores[order].astype(np.int64)


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5, scale: float = 256.0,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k largest inner products of every query with all other vectors.

    ``is_query`` is a condition on ``vec_id``. Columns: query_id, rank from 1,
    vec_id, score; ties go to the smaller vec_id, and there are fewer than k
    rows where there are fewer vectors. Components count as floor(scale * x).
    Vectors that are null, or hold a null or a number that isn't finite, take
    no part, nor do rows without an id. Repeated rows count once; a shorter
    vector counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
    queries = valid.where(is_query)
    n_queries, n_vectors = queries.count(), valid.count()
    blocks = max(1, -(-n_vectors // BLOCK_VECTORS))
    dealt = valid.repartition(blocks, "vec_id")
    groups = max(1, -(-n_queries // QUERIES_TOGETHER))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    return reduce(DataFrame.unionByName, [
        _search(dealt, spark.sparkContext.broadcast(queries.where(group == g).distinct().toArrow()), k, scale)
        for g in range(groups)])


def _search(vectors: DataFrame, queries, k: int, scale: float) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        asked = queries.value
        if not held or not asked.num_rows:
            return
        rows = pa.Table.from_batches(held)
        width = max(quantised(t["vector"], 0).shape[1] for t in (rows, asked))
        table = np.unique(np.c_[rows["vec_id"].to_numpy(), quantised(rows["vector"], scale, width)], axis=0)
        lists = SortedLists(table[:, 0], table[:, 1:])
        for query_id, query in zip(asked["vec_id"].to_pylist(), quantised(asked["vector"], scale, width)):
            ids, scores = lists.best(query_id, query, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    found = vectors.mapInArrow(each, "query_id long, vec_id long, score long").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
