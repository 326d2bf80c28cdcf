"""Exact top-k inner products by reading sorted lists, without random access.

A block of vectors keeps one list per dimension, sorted by that component. A query
reads all lists from their best end, to growing depths, and keeps for every vector a
lower and an upper bound of its score: the sum of what was read, plus the worst or
the best that unread lists can still give. Reading stops when no vector outside
the current candidates can reach the k-th best score; the candidates' final scores
are then resolved. A task carries its k-th best score from block to block, which
shortens the reading of later ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK = 2048       # vectors that share one set of sorted lists
GROUP = 16384      # vectors that one task reads, block by block
QUERIES = 2048     # queries of one task
BATCH = 256        # queries that read the lists together
FEW = 32           # candidates few enough to resolve at once


def quantise(vector: Column) -> Column:
    """floor(256 * x) per component; null where the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


class SortedLists:
    """The vectors of one block with a list of rows per dimension, sorted by component.

    A query reads a dimension's list from the top where its own component is
    positive and from the bottom where it is negative, so a batch of queries shares
    what was read up to one depth.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, order, axis=0)
        self.place = np.argsort(order, axis=0)   # of each row in each list, from the bottom

    def bounds(self, depth: int, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest scores (row, query) after reading ``depth`` entries of every list."""
        from_top, from_bottom = self.place >= len(self.ids) - depth, self.place < depth
        low = (np.where(from_top, self.vectors, self.sorted[0]) @ up
               + np.where(from_bottom, self.vectors, self.sorted[-1]) @ down)
        high = (np.where(from_top, self.vectors, self.sorted[-depth]) @ up
                + np.where(from_bottom, self.vectors, self.sorted[depth - 1]) @ down)
        return low, high

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, reach: np.ndarray):
        """(query, id, score) of all rows that can be among a query's k best and score its ``reach``."""
        n, open_queries, found = len(self.ids), np.arange(len(own)), []
        up, down = np.maximum(queries, 0).T, np.minimum(queries, 0).T
        depth = max(n // 16, 1)
        while len(open_queries):
            low, high = self.bounds(depth, up[:, open_queries], down[:, open_queries])
            other = self.ids[:, None] != own[open_queries]
            if n > k:
                low[~other] = -np.inf if low.dtype == np.float64 else np.iinfo(np.int64).min
                reach[open_queries] = np.maximum(reach[open_queries], np.partition(low, n - k, axis=0)[n - k])
            candidates = other & (high >= reach[open_queries])
            # Few candidates are resolved now; other queries read on, at last to the end.
            done = (candidates.sum(axis=0) <= max(FEW, k)) | (depth == n)
            row, query = np.nonzero(candidates & done)
            query = open_queries[query]
            found.append((query, self.ids[row], np.einsum("ij,ij->i", self.vectors[row], queries[query])))
            open_queries, depth = open_queries[~done], min(2 * depth, n)
        return [np.concatenate(part) for part in zip(*found)]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros."""
    lists = column.combine_chunks()
    length = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(length), width), np.int64)
    out[np.arange(width) < length[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _search_task(k: int):
    def search(table: pa.Table) -> pa.Table:
        width = max(pc.max(pc.list_value_length(table["vector"])).as_py(), 1)
        is_query = np.array(table["is_query"].to_pylist())
        ids, vectors = table["vec_id"].to_numpy(), _matrix(table["vector"], width)
        if width * float(np.abs(vectors).max()) ** 2 < 2 ** 53:
            vectors = vectors.astype(np.float64)   # still exact, and much faster to multiply
        asked, members = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        blocks = [SortedLists(ids[part], vectors[part])
                  for part in np.split(members, range(BLOCK, len(members), BLOCK)) if len(part)]
        found = [np.empty((3, 0), np.int64)]
        for first in range(0, len(asked), BATCH):
            batch = asked[first:first + BATCH]
            best = np.empty((3, 0), np.int64)   # query in the batch, id, score
            reach = np.full(len(batch), np.iinfo(np.int64).min, vectors.dtype)
            for block in blocks:
                best = np.hstack((best, np.array(block.search(ids[batch], vectors[batch], k, reach), np.int64)))
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                start = np.searchsorted(best[0], np.arange(len(batch)))
                rank = np.arange(best.shape[1]) - start[best[0]]
                reach[best[0, rank == k - 1]] = best[2, rank == k - 1]
                best = best[:, rank < k]
            best[0] = ids[batch][best[0]]
            found.append(best)
        return pa.table(list(np.hstack(found)), names=["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row with the other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Components count as floor(256 * x). Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id. Fewer than ``k``
    candidates are all returned. Rows with a null id, a null vector or a component
    that is null or not finite take no part; equal rows count once; a shorter vector
    counts as filled up with zeros. Queries meet the other vectors in blocks, so
    neither side has to fit in one task.
    """
    clean = (vectors.select(F.col("vec_id").cast("long"), quantise(F.col("embedding")).alias("vector"))
             .where("vec_id is not null and vector is not null").distinct())
    asked = clean.where(is_query)
    groups = max(1, math.ceil(clean.count() / GROUP))
    parts = max(1, math.ceil(asked.count() / QUERIES))
    spread = F.xxhash64("vec_id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    members = clean.select("*", F.lit(False).alias("is_query"),
                           F.pmod(spread, F.lit(groups)).alias("group"), every(parts).alias("part"))
    askers = asked.select("*", F.lit(True).alias("is_query"), every(groups).alias("group"),
                          F.pmod(spread, F.lit(parts)).alias("part"))
    found = members.unionByName(askers).groupBy("group", "part").applyInArrow(
        _search_task(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector in the ``embeddings`` table."""
    return top_k(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
