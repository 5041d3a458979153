"""Exact nearest vectors by inner product with the threshold algorithm.

Vectors are compared in whole numbers: each component ``x`` as ``floor(256 * x)``.
They are dealt into blocks, and each block sorts its vectors once per dimension.
A query walks down all these lists together, from the end that suits the sign of
its own component, and scores every vector it meets.  No vector further down can
score more than the sum over the lists of what stands at the current depth; once
that bound is below the k-th best score, the block is done.  The best of all
blocks are the result.

Every vector is searched, and nothing is approximated.  Ties go to the smaller
id.  A vector that is null, or holds a null or non-finite component, takes no
part, neither does a candidate of another length than the query.  A repeated row
counts once, as a query and as a candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors sorted together, and queries that search them in one task.
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 4_096


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(256 * flat.astype(np.float64)).reshape(-1, dims)


class SortedLists:
    """A block of vectors with a list for each dimension, ordered by component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), best first, without the query's own id."""
        n = len(self.ids)
        use = np.flatnonzero(query)
        up = query[use] > 0
        seen = np.zeros(n, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        depth = 0
        while depth < n:
            deeper = min(n, max(4, 2 * depth))
            at = np.arange(depth, deeper)[:, None]
            met = np.zeros(n, bool)
            met[self.order[np.where(up, n - 1 - at, at), use]] = True
            if not len(use):
                met[:], deeper = True, n
            new = np.flatnonzero(met & ~seen)
            seen |= met
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            other = self.ids[rows] != own
            rows, scores = rows[other], scores[other]
            best = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
            depth = deeper
            bound = self.sorted[np.where(up, n - depth, depth - 1), use] @ query[use]
            if len(rows) == k and bound < scores[-1]:
                break
        return [(int(s), int(i)) for s, i in zip(scores, self.ids[rows])]


def _distinct(rows: pa.Table) -> pa.Table:
    """``rows`` without those that repeat another one."""
    ids = rows["vec_id"].to_pylist()
    if len(set(ids)) == len(ids):
        return rows
    return rows.take(list({(i, *v): at for at, (i, v) in enumerate(zip(ids, rows["embedding"].to_pylist()))}.values()))


def _search_block(k: int):
    def search(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(vectors) and len(queries):
            dims = key[0].as_py()
            vectors, queries = _distinct(vectors), _distinct(queries)
            x, q = _matrix(vectors["embedding"], dims), _matrix(queries["embedding"], dims)
            most = float(np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * dims)
            # Sums of whole numbers are exact in the narrowest type that holds them all.
            kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else object
            x, q = (m.astype(kind) if kind is not object else np.vectorize(int, otypes=[object])(m) for m in (x, q))
            lists = SortedLists(vectors["vec_id"].to_numpy(), x)
            for own, query in zip(queries["vec_id"].to_pylist(), q):
                found += [(own, i, s) for s, i in lists.top(own, query, k)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best partners (all, if fewer) of every vector that ``is_query`` selects.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = vectors.select("vec_id", "embedding", is_query.alias("_query")).where(
        f"vec_id is not null and size(embedding) > 0 and {finite}"
    )
    n, n_queries = usable.agg(F.count("*"), F.count_if("_query")).first()
    row_blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_QUERIES))
    mark = F.xxhash64("vec_id", "embedding")
    cell = [F.size("embedding").alias("dims"), "rows", "asked"]

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = usable.withColumns({"rows": F.pmod(mark, F.lit(row_blocks)).cast("int"), "asked": every(query_blocks)})
    asked = usable.where("_query").withColumns(
        {"asked": F.pmod(mark, F.lit(query_blocks)).cast("int"), "rows": every(row_blocks)}
    )
    columns = ["vec_id", "embedding", *cell]
    best = (
        rows.select(*columns)
        .groupBy("dims", "rows", "asked")
        .cogroup(asked.select(*columns).groupBy("dims", "rows", "asked"))
        .applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
