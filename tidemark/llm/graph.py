"""Connected components of links between documents, by repeated shuffles of small rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import store


def components(links: DataFrame, run_dir: str, name: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of ``links`` (columns ``a``, ``b``).

    Alternates large-star and small-star steps (Kiveris et al., 2014), which
    reach stars within O(log^2 n) rounds, usually a handful. Each round is
    stored under ``run_dir``. Neighbours are only ever reduced to their
    minimum, so a node with very many links needs no large group.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                  run_dir, f"{name}_0")
    state, turn = None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # Large star: larger neighbours (v > u) connect to the smallest of u's neighbourhood.
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: u and its smaller neighbours connect to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where(
            "u != v").distinct()
        turn += 1
        edges = store(small, run_dir, f"{name}_{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            break
        state = tuple(now)
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select(F.col("v"), F.col("v")).distinct())
