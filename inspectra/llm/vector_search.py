"""Exact top-k vectors by inner product, with the no-random-access algorithm.

Each dimension is a list of a block's vectors, sorted by what they add to a
query's score. The lists are read from the best end, all to the same depth. A
vector's score then lies between a lower bound (unread entries at the list's
last value) and an upper bound (unread entries at the value last read). Reading
stops when few vectors outside the best k can still qualify, and only their
scores are resolved. All queries of a block share one read: the bounds of every
pair are four matrix products.

Queries and candidates meet in blocks of fixed size, so a task's memory does not
grow with the input. Components are whole numbers after scaling, so sums are
exact as long as scores stay below 2**53.

Defined results for odd input: vectors that are null, empty, of another length than the
rest, or hold null or non-finite components take no part; equal scores go to the smaller
id; a query with fewer candidates than k returns them all; an empty table gives
an empty result. Only the id and vector columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Candidates and queries that meet in one task.
CANDIDATES = 16_384
QUERIES = 2_048
#: Share of each sorted list that is read before the bounds are looked at again.
DEPTHS = (0.5, 0.75, 0.875)


class SortedLists:
    """A block of vectors with every dimension's values in order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._ordered = np.sort(vectors, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper score bounds (query by vector) after reading ``depth`` entries of each list.

        A positive query component reads its list from the largest value down, a
        negative one from the smallest up.
        """
        x, ordered = self.vectors, self._ordered
        plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
        from_top, from_bottom = ordered[-depth], ordered[depth - 1]
        upper = plus @ np.maximum(x, from_top).T + minus @ np.minimum(x, from_bottom).T
        lower = plus @ np.where(x >= from_top, x, ordered[0]).T + minus @ np.where(x <= from_bottom, x, ordered[-1]).T
        return lower, upper


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, vector id, score) of each query's k best vectors of the block other than itself."""
    order = np.argsort(ids)
    vectors, ids = vectors[order], ids[order]
    own = query_ids[:, None] == ids[None, :]
    open_pairs = ~own
    if len(ids) > 4 * k:
        lists = SortedLists(vectors)
        for depth in DEPTHS:
            lower, upper = lists.bounds(queries, max(1, int(depth * len(ids))))
            lower[own] = -np.inf
            # k other vectors score at least this much, so one whose upper bound is lower cannot qualify.
            reached = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
            open_pairs &= upper >= reached[:, None]
            if open_pairs.sum() <= 8 * k * len(queries):
                break
    found = []
    for row, candidates in enumerate(open_pairs):
        at = np.flatnonzero(candidates)
        scores = vectors[at] @ queries[row]
        best = np.argsort(-scores, kind="stable")[:k]  # vectors are in id order, so ties keep the smaller id
        found.append((np.full(len(best), query_ids[row]), ids[at[best]], scores[best].astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, id and ``score`` of each query's k best other vectors.

    Components count as floor(scale * x). ``is_query`` tells which rows are queries too.
    """
    value = F.col(vector_col).cast("array<double>")
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(whole & (F.size(value) > 0)).select(
        F.col(id_col).alias("id"),
        F.transform(value, lambda x: F.floor(scale * x).cast("double")).alias("vector"),
        is_query.alias("query"),
    )
    counted = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"))
    usual = counted.orderBy(F.desc("rows"), "n").first()
    n, rows, queries = usual or (0, 0, 0)
    usable = usable.where(F.size("vector") == n)
    blocks, query_blocks = -(-rows // CANDIDATES) or 1, -(-queries // QUERIES) or 1

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    # Every block of queries meets every block of candidates.
    candidates = usable.select("id", "vector", F.lit(False).alias("asks"), block(blocks).alias("b"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    asking = usable.where("query").select("id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), block(query_blocks).alias("q"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        matrix = pa.concat_arrays(table["vector"].chunks).flatten().to_numpy().reshape(len(ids), -1)
        if asks.any() and not asks.all():
            for start in range(0, len(mine := np.flatnonzero(asks)), 256):
                part = mine[start : start + 256]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in best_of_block(matrix[part], ids[part], matrix[~asks], ids[~asks], k)], names=["query_id", "_id", "score"]
                )

    best = candidates.unionByName(asking).groupBy("b", "q").applyInArrow(search, "query_id long, _id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("_id").alias(id_col), "score")
