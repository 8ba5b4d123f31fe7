"""Exact search for the largest inner products with ball trees.

Vectors are spread over tasks; each task builds ball trees over its shards
and answers every query by branch and bound: nodes are visited in the order
of their upper bound, and none is opened whose bound is below the score of
the query's k-th best vector so far. That score is shared: it starts from a
small sample of all vectors, and each tree of a task hands it to the next.
Queries come in blocks of bounded size, each broadcast for one pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import materialize, run_folder

LEAF = 128

FOUND = "query_id long, id long, score double"


class BallTree:
    """Balls around halves of halves of the vectors, down to small leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.arange(len(ids))
        self.nodes: list[tuple[np.ndarray, float, int, int, int]] = []
        todo = [(0, len(ids), -1)]
        while todo:
            lo, hi, parent = todo.pop()
            own = vectors[order[lo:hi]]
            centre = own.mean(axis=0)
            radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
            if parent >= 0:
                self.nodes[parent] = (*self.nodes[parent][:4], len(self.nodes))
            leaf = hi - lo <= LEAF or radius == 0
            self.nodes.append((centre, radius, lo, hi, -1 if leaf else 0))
            if not leaf:
                middle = (hi - lo) // 2
                widest = own[:, np.argmax(own.max(axis=0) - own.min(axis=0))]
                order[lo:hi] = order[lo:hi][np.argpartition(widest, middle)]
                # The right half is made last and so known to its parent; the left one follows the parent.
                todo += [(lo + middle, hi, len(self.nodes) - 1), (lo, lo + middle, -1)]
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors of other ids that score
        ``least`` or more; of equal scores, the smaller ids."""
        norm = float(np.sqrt(query @ query))

        def bound(node: int) -> float:
            centre, radius = self.nodes[node][:2]
            return float(query @ centre) + norm * radius * (1 + 1e-9) + 1e-6

        ids, scores = np.empty(0, np.int64), np.empty(0)
        heap = [(-bound(0), 0)]
        while heap and -heap[0][0] >= least:
            node = heapq.heappop(heap)[1]
            _, _, lo, hi, right = self.nodes[node]
            if right > 0:
                for child in (node + 1, right):
                    heapq.heappush(heap, (-bound(child), child))
                continue
            got = self.vectors[lo:hi] @ query
            kept = (got >= least) & (self.ids[lo:hi] != query_id)
            ids, scores = np.concatenate([ids, self.ids[lo:hi][kept]]), np.concatenate([scores, got[kept]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, scores[-1])
        return ids, scores


def _matrices(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors for each number of dimensions."""
    column = table.column("vector").combine_chunks()
    ids, lengths = table.column("id").to_numpy(), np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield ids[rows], values[starts[rows][:, None] + np.arange(n)]


def _least_scores(queries: list[tuple[np.ndarray, np.ndarray]], sample: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[np.ndarray]:
    """For each query the k-th best score within the sample, or -inf."""
    by_size = {vectors.shape[1]: (ids, vectors) for ids, vectors in sample}
    out = []
    for ids, vectors in queries:
        least = np.full(len(ids), -np.inf)
        others, there = by_size.get(vectors.shape[1], (ids[:0], vectors[:0]))
        if len(others) > k:
            for at in range(0, len(ids), 256):
                scores = vectors[at : at + 256] @ there.T
                scores[ids[at : at + 256, None] == others] = -np.inf
                least[at : at + 256] = np.partition(scores, -k, axis=1)[:, -k]
        out.append(least)
    return out


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 50_000, query_block: int = 10_000, sample_rows: int = 5_000) -> DataFrame:
    """For each query the ``k`` vectors of other ids with the largest inner
    product: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Both inputs have ``id`` (long) and ``vector`` (array<double>). Equal
    scores rank by smaller id. Rows whose id or vector is null, or whose
    vector has a null or non-finite component, take no part; vectors meet
    only queries with as many components. A query with fewer than ``k``
    others gets them all. Repeated rows count one by one. Scores of whole
    numbers are exact while they stay below 2**53.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", is_finite)
    vectors, queries = (df.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite) for df in (vectors, queries))
    n_vectors, n_queries = vectors.count(), queries.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    sample = list(_matrices(vectors.where(share < 1_000_000 * sample_rows / max(n_vectors, 1)).toArrow()))
    blocks = max(1, -(-n_queries // query_block))
    folder = run_folder(spark, "top-inner-products")
    parts = []
    for block in range(blocks):
        asked = list(_matrices(queries.where(F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)) == block).toArrow()))
        shared = spark.sparkContext.broadcast((asked, _least_scores(asked, sample, k)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, least = shared.value[0], [x.copy() for x in shared.value[1]]
            for shard in _shards(batches, shard_rows):
                for ids, matrix in _matrices(shard):
                    tree = BallTree(ids, matrix)
                    for (query_ids, query_vectors), bounds in zip(queries, least, strict=True):
                        if query_vectors.shape[1] != matrix.shape[1]:
                            continue
                        found = [tree.search(q, v, k, b) for q, v, b in zip(query_ids, query_vectors, bounds, strict=True)]
                        bounds[:] = [max(b, s[-1]) if len(s) == k else b for (_, s), b in zip(found, bounds, strict=True)]
                        counts = [len(i) for i, _ in found]
                        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, counts)), *(pa.array(np.concatenate(x)) for x in zip(*found, strict=True))], names=["query_id", "id", "score"])

        parts.append(materialize(vectors.mapInArrow(search, FOUND), f"{folder}/{block}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _shards(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
