"""Exact top-k search by inner product, score at a time over impact-ordered postings.

The postings of all dimensions (the components of the vectors) are cut into
levels by their size, whatever their dimension. Queries visit the levels from
the largest postings down, many queries at a time. What the postings still
unread can change a score by is known after each level; the search ends when
that proves that few enough vectors can be among the best, and those are then
scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import matrix

# Levels of postings; vectors per index block and queries per query block; of these, how many are searched at a time.
LEVELS = 4
INDEX_BLOCK, QUERY_BLOCK = 60_000, 20_000
INDEX_ROWS, QUERY_ROWS = 10_000, 64


class ImpactIndex:
    """Impact-ordered postings of integer vectors (one row each)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        unread = self.vectors.astype("f4")
        size = np.abs(unread)
        # Sums of 32-bit floats are off by less than this share of the longest vector's length.
        rounding = 2 * (vectors.shape[1] + LEVELS) * np.finfo("f4").eps * _longest(unread)
        self.levels, self.rest = [], []
        # Each level has half of the postings left, the last one all of them.
        for least in [*np.quantile(size, 0.5 ** np.arange(1, LEVELS)), 0]:
            level = np.where(size >= least, unread, 0)
            unread -= level
            self.levels.append(level)
            self.rest.append(_longest(unread) + rounding)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best rows (ties to smaller ids) of each query, without those of its own id: query ids, ids and scores."""
        reached = np.zeros((len(queries), len(self.ids)), "f4")
        for scores, *own in zip(reached, *(np.searchsorted(self.ids, query_ids, side) for side in ("left", "right")), strict=True):
            scores[slice(*own)] = -np.inf
        lengths = np.linalg.norm(queries.astype("f8"), axis=1)
        for level, rest in zip(self.levels, self.rest, strict=True):
            reached += queries.astype("f4") @ level.T
            # A row whose score can't get to the least that the k-th best one will have isn't among the best k.
            best = np.partition(reached, -k, axis=1)[:, -k] if k <= len(self.ids) else np.full(len(queries), -np.inf)
            possible = reached >= np.maximum(best - 2 * rest * lengths, np.finfo("f4").min)[:, None]
            if possible.sum() <= len(queries) * max(20 * k, len(self.ids) // 50):
                break
        found = []
        for query_id, query, rows in zip(query_ids, queries, map(np.flatnonzero, possible), strict=True):
            score = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -score))[:k]
            found.append(np.stack([np.full(len(best), query_id), self.ids[rows[best]], score[best]]))
        return np.concatenate(found, axis=1)


def _longest(vectors: np.ndarray) -> float:
    return math.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype="f8").max())


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or NULL if the vector or a component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both need ``vec_id`` (whole numbers) and ``vector`` (whole numbers, missing
    ones at the end count as 0); rows with a NULL in either column take no part. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, with ties going to
    the smaller ``vec_id``. Rows with the query's own ``vec_id`` are left out;
    equal queries are answered once; fewer than ``k`` other rows give all.

    Index and queries are cut into blocks of bounded size that meet pairwise;
    small indexes are cut further, to keep all cores busy.
    """
    rows = vectors.select("vec_id", "vector").dropna()
    asked = queries.select("vec_id", "vector").dropna().distinct()
    # Sizes of blocks need no exact count, so no vector is read for them.
    count, cores = vectors.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, math.ceil(count / INDEX_BLOCK), min(2 * cores, count // 1000))
    asks = max(1, math.ceil(queries.select("vec_id").distinct().count() / QUERY_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = rows.select("*", own(parts).alias("part"), F.lit(False).alias("asks")).select("*", each(asks).alias("ask")).unionByName(
        asked.select("*", own(asks).alias("ask"), F.lit(True).alias("asks")).select("*", each(parts).alias("part")))
    result = pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")])

    def search(tile: pa.Table) -> pa.Table:
        ids, vectors, is_query = tile["vec_id"].to_numpy(), matrix(tile["vector"]), tile["asks"].to_numpy()
        if is_query.all() or not is_query.any() or not vectors.shape[1]:
            return result.empty_table()
        indexed, asking = np.flatnonzero(~is_query), np.flatnonzero(is_query)
        found = []
        for own in np.split(indexed, range(INDEX_ROWS, len(indexed), INDEX_ROWS)):
            index = ImpactIndex(ids[own], vectors[own])
            for some in np.split(asking, range(QUERY_ROWS, len(asking), QUERY_ROWS)):
                found.append(index.search(ids[some], vectors[some], k))
        return pa.table(list(np.concatenate(found, axis=1)), schema=result)

    best = tiles.repartition(parts * asks, "part", "ask").groupBy("part", "ask").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
