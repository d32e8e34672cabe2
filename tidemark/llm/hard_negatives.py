"""Mines hard negatives for contrastive training: rows of another label that score just below a positive.

The highest inner products are the nearest neighbours once every candidate
gets one more component that lifts it to the same length. So candidates go
into cover trees. Each node knows how far its farthest row lies from its
centre, which bounds every inner product below it from both sides. Many
searches go through a tree together: each opens the leaf with its best bound
first, then all others that may hold rows within the scores it asks for and
can still improve on what it has. Scores are whole numbers and always exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import matrix, new_run_dir, store

# Rows of a tree and queries that meet it at a time; rows of a leaf; children of a node at most; searches that go together.
TREE_ROWS, QUERY_ROWS, LEAF_ROWS, CHILDREN, TOGETHER = 20_000, 20_000, 1_000, 16, 500


class CoverTree:
    """Cover tree over whole-number vectors (one row each) with their ids and labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        squares = np.einsum("ij,ij->i", vectors.astype("f8"), vectors.astype("f8"))
        self.top = float(squares.max())
        points = np.column_stack([vectors, np.sqrt(self.top - squares)])
        centres, radii, parents, leaves, order = [], [], [], [], []
        # Each open node comes with its parent's number and its rows, the centre first.
        open_nodes = [(-1, np.arange(len(ids)))]
        while open_nodes:
            parent, rows = open_nodes.pop()
            own, nearest = len(centres), np.zeros(len(rows), int)
            away = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
            centres.append(rows[0])
            radii.append(away.max())
            parents.append(parent)
            if len(rows) <= leaf_rows or not radii[own]:
                # Copies of one vector may be many more than a leaf has.
                leaves += [(own, slice(len(order) + at, len(order) + min(at + leaf_rows, len(rows)))) for at in range(0, len(rows), leaf_rows)]
                order.extend(rows)
                continue
            # The next level halves the radius: the farthest row becomes a centre until all are covered.
            firsts = [0]
            while len(firsts) < CHILDREN and away.max() > radii[own] / 2:
                firsts.append(int(away.argmax()))
                other = np.linalg.norm(points[rows] - points[rows[firsts[-1]]], axis=1)
                nearest[other < away] = len(firsts) - 1
                away = np.minimum(away, other)
            for n, first in enumerate(firsts):
                group = np.flatnonzero(nearest == n)
                open_nodes.append((own, rows[np.concatenate(([first], group[group != first]))]))
        # Inner products below 2^53 are exact in 64-bit floats too, and much faster.
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype("f8")
        self.centres, self.radii = vectors[centres].astype("f8"), np.array(radii)
        self.parents, self.leaves = parents, leaves

    def search(self, queries: np.ndarray, own_ids: np.ndarray, labels: np.ndarray, same_label: bool, low: np.ndarray, high: np.ndarray,
               k: int) -> np.ndarray:
        """The ``k`` best rows with scores from ``low`` to ``high`` for each query: the query's number, ids and scores.

        Rows have the query's label, or another one unless ``same_label``, and never its own id.
        """
        queries, floor, ceiling = (x.astype("f8") for x in (queries, low, high))
        size = np.einsum("ij,ij->i", queries, queries) + self.top
        away, slack = np.sqrt(np.maximum(size - 2 * (self.centres @ queries.T), 0)), 1 + size * 1e-9
        most = (size - np.maximum(away - self.radii[:, None], 0) ** 2) / 2 + slack
        least = (size - (away + self.radii[:, None]) ** 2) / 2 - slack
        for node, parent in enumerate(self.parents[1:], 1):
            most[node], least[node] = np.minimum(most[node], most[parent]), np.maximum(least[node], least[parent])
        nearest = most[[node for node, _ in self.leaves]].argmax(axis=0)
        # The best scores known so far; the lowest one that still counts rises to the k-th best.
        best, found = np.full((len(queries), k), -np.inf), np.empty((3, 0), "i8")
        for first in (True, False):
            for leaf, (node, rows) in enumerate(self.leaves):
                asks = np.flatnonzero(((nearest == leaf) == first) & (most[node] >= floor) & (least[node] <= ceiling))
                if not len(asks):
                    continue
                scores = queries[asks] @ self.vectors[rows].T
                fits = (self.labels[rows] == labels[asks, None]) == same_label
                fits &= (self.ids[rows] != own_ids[asks, None]) & (scores <= ceiling[asks, None])
                scores[~fits] = -np.inf
                best[asks] = np.sort(np.concatenate([best[asks], np.sort(scores, axis=1)[:, -k:]], axis=1), axis=1)[:, -k:]
                floor[asks] = np.maximum(floor[asks], best[asks, 0])
                ask, row = np.divmod(np.flatnonzero(scores >= floor[asks, None]), scores.shape[1])
                new = np.stack([asks[ask], self.ids[rows][row], scores[ask, row].astype("i8")])
                found = np.concatenate([found, new], axis=1)
                if found.shape[1] > 10 * best.size:
                    found = _best(found, k)
        return _best(found, k)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of each query among rows of query, id and score, in order."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < k]


def _search(rows: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each window of each query: ``anchor_id``, ``window`` (its number), ``vec_id``, ``score``, ``rank``.

    ``queries`` have ``vec_id``, ``label``, ``vector`` and ``windows``. Rows and queries are cut into blocks that meet pairwise.
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    # Small tables are cut further, to keep all cores busy.
    trees = max(1, math.ceil(count / TREE_ROWS), min(2 * cores, count // 1000))
    asks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    tiles = [t.repartition(trees * asks, "tree", "ask").groupBy("tree", "ask") for t in (
        rows.select("vec_id", "label", "vector", own(trees).alias("tree"), each(asks).alias("ask")),
        queries.select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("query"), "windows",
                       own(asks).alias("ask"), each(trees).alias("tree")))]
    leaf_rows = LEAF_ROWS
    result = pa.schema([(c, pa.int64()) for c in ("anchor_id", "window", "vec_id", "score")])

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(block) or not len(asked):
            return result.empty_table()
        width = max(int(t.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (block["vector"], asked["query"]))
        labels, codes = np.unique(np.array(block["label"].to_pylist(), object).astype(str), return_inverse=True)
        tree = CoverTree(block["vec_id"].to_numpy().astype("i8"), codes, matrix(block["vector"], width), leaf_rows)
        number = {label: n for n, label in enumerate(labels.tolist())}
        own_labels = np.array([number.get(str(label), -1) for label in asked["own_label"].to_pylist()])
        anchors, queries, windows = asked["anchor_id"].to_numpy(), matrix(asked["query"], width), asked["windows"].combine_chunks()
        # Each window of a query is searched on its own.
        counts = windows.value_lengths().to_numpy()
        query, window = np.repeat(np.arange(len(counts)), counts), np.concatenate([np.arange(n) for n in counts])
        low, high = (windows.flatten().field(c).to_numpy() for c in ("low", "high"))
        parts = []
        for at in range(0, len(query), TOGETHER):
            some = slice(at, at + TOGETHER)
            own = query[some]
            ask, ids, scores = tree.search(queries[own], anchors[own], own_labels[own], same_label, low[some], high[some], k)
            parts.append(np.stack([anchors[own][ask], window[some][ask], ids, scores]))
        return pa.table(list(np.concatenate(parts, axis=1)), schema=result)

    found = tiles[0].cogroup(tiles[1]).applyInArrow(search, "anchor_id long, window long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
         run_dir: str | None = None) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``vectors`` needs ``vec_id`` (whole numbers), ``label`` and ``vector``
    (whole numbers with inner products below 2^53; missing ones at the end
    count as 0); a row with a NULL in any of them takes no part, and of rows
    with equal ``vec_id`` the smallest by label and vector does. Anchors are
    the rows for which ``is_anchor`` holds. An anchor's positives are the
    ``positives`` other rows of its label that score highest with it, all if
    there are fewer. For each of them, the first ``negatives`` rows of other
    labels are returned whose score is at most the positive's and at least
    ``percent`` percent of it; ties go to the smaller ``vec_id``. A positive
    with a negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    run_dir = run_dir or new_run_dir(vectors.sparkSession, "hard_negatives")
    whole = vectors.select("vec_id", "label", "vector").dropna().where(F.forall("vector", lambda x: x.isNotNull()))
    rows = store(whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"),
                 run_dir, "vectors")
    anchors = rows.where(is_anchor)
    any_score = F.array(F.struct(F.lit(-2 ** 63).alias("low"), F.lit(2 ** 63 - 1).alias("high")))
    best = store(_search(rows, anchors.withColumn("windows", any_score), positives, same_label=True).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), run_dir, "positives")
    # Rounded up; above the positive's score, so without a match, where that is negative.
    lowest = F.expr(f"(positive_score * {int(percent)} + 99) div 100")
    windows = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        "window", lowest.alias("low"), F.col("positive_score").alias("high")))).alias("windows"))
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _search(rows, asked, negatives, same_label=False)
    return found.join(best, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
