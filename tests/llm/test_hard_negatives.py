"""Hard negative mining against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import hard_negatives, queries

SCHEMA = "vec_id long, label string, vector array<long>, part string, window string"


def expected(rows, anchors, positives=5, negatives=5, percent=80):
    """``rows`` are (id, label, vector) without NULLs and with distinct ids."""
    out = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        best = [(i, -s) for s, i, other in scored if other == label][:positives]
        for positive, top in best:
            fit = [(i, -s) for s, i, other in scored if other != label and percent * top <= -100 * s <= 100 * top][:negatives]
            out += [(a, positive, n, i, top, s) for n, (i, s) in enumerate(fit, 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                              "negative_score").collect())


def test_equals_a_comparison_of_all_rows(spark, monkeypatch):
    # Clusters, copies of one vector, ties, a zero vector and a far longer one.
    pick = np.random.default_rng(3)
    centres = pick.integers(-300, 300, (6, 12))
    rows = [(i, f"l{i % 3}", (centres[i % 6] + pick.integers(-90, 90, 12)).tolist()) for i in range(700)]
    rows += [(700 + i, f"l{i % 2}", centres[0].tolist()) for i in range(150)] + [(900, "l0", [0] * 12), (901, "l1", [4000] * 12)]
    odd = [(950, None, [1] * 12), (951, "l0", None), (952, "l0", [None] * 12), (None, "l0", [1] * 12), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows + odd], SCHEMA).repartition(3)
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    assert found(hard_negatives.mine(docs, F.col("vec_id") % 9 == 0)) == expected(rows, set(range(0, 999, 9)))


def test_searches_that_go_together_find_what_each_finds_alone():
    # A fifth of the rows are copies of one vector, more than a leaf has; ids are too large for floats.
    pick = np.random.default_rng(8)
    vectors, labels, ids = pick.integers(-40, 40, (500, 6)), pick.integers(0, 3, 500), 2 ** 60 + pick.permutation(500)
    vectors[::5] = vectors[0]
    tree = hard_negatives.CoverTree(ids, labels, vectors, 16)
    assert max(rows.stop - rows.start for _, rows in tree.leaves) == 16
    asked, low = np.arange(0, 500, 7), np.where(np.arange(72) % 3, -2 ** 63, 0)
    high = np.where(np.arange(72) % 2, 2 ** 63 - 1, 3000)
    for same_label in (True, False):
        want = []
        for n, a in enumerate(asked):
            fit = sorted((-int(v @ vectors[a]), i) for v, i, label in zip(vectors, ids, labels)
                         if i != ids[a] and (label == labels[a]) == same_label and low[n] <= v @ vectors[a] <= high[n])
            want += [(n, i, -s) for s, i in fit[:4]]
        got = tree.search(vectors[asked], ids[asked], labels[asked], same_label, low, high, 4)
        assert list(zip(*got)) == want


def test_few_rows_short_vectors_and_empty_tables(spark):
    rows = [(1, "a", [3]), (2, "a", [2, 5]), (3, "b", [2, 0]), (4, "c", []), (1, "a", [9])]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert found(hard_negatives.mine(docs, F.lit(True))) == [(1, 2, 1, 3, 6, 6)]
    assert found(hard_negatives.mine(docs.where("vec_id is null"), F.lit(True))) == []
    assert found(hard_negatives.mine(docs, F.lit(False))) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mined_negatives_of_the_embeddings(spark, scale):
    rows = []
    for r in spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, [math.floor(256 * x) for x in r.embedding]))
    got = queries.mined_negatives(spark, data_dir(scale))
    assert [f.dataType.simpleString() for f in got.schema] == ["bigint", "bigint", "int", "bigint", "bigint", "bigint"]
    assert found(got) == expected(rows, {r[0] for r in rows if r[0] % 100 == 0}) != []
