"""Groups documents whose sets of word shingles are similar (Jaccard), at any size of group.

1. Documents with equal shingle sets form one class, so copies cost nothing further.
2. Minimum hashes bring classes that may be similar into common clusters. The
   number of hash bands follows from the threshold, so that a pair exactly at
   it is missed with a chance of at most ``MISSED``.
3. The more documents there are, the more of them are chained into one cluster
   by passages that many share. Clusters of many sets are therefore taken apart
   by rare shingles: similar sets share one of the few rarest of either.
4. Each cluster is joined exactly by a signature tree. A large cluster is cut
   into blocks of bounded size; first every block meets the cluster's first
   block, and only if that leaves the cluster in pieces do all blocks meet.
5. The links' connected components are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_names, in_slices, new_run_dir, store
from tidemark.llm.graph import components
from tidemark.llm.shingles import WordHashes, minhashes, mixed, shingle_set
from tidemark.llm.signature_tree import SignatureTree

ROWS_PER_BAND, MISSED = 3, 1e-9
# Shingles per block of a cluster (8 bytes each) and per group of small clusters.
BLOCK_SHINGLES = 1_500_000
# Sets per block, and sets from which on a cluster is taken apart by rare shingles: a tree's work can grow with their square.
BLOCK_SETS, MANY_SETS = 10_000, 10_000


def bands_for(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS_PER_BAND)) if percent < 100 else 1


def shingle_sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``, ``set_key`` (equal for equal sets,
    NULL if empty) and ``buckets`` (one per hash band)."""
    bands = bands_for(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in in_slices(batches):
            sizes, keys, buckets = [], [], []
            for text in batch.column(1):
                tokens = shingle_set(known.of(text.as_py()), words)
                sizes.append(len(tokens))
                keys.append(xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None)
                if len(tokens):
                    low = minhashes(tokens, bands * ROWS_PER_BAND).reshape(bands, ROWS_PER_BAND)
                    mix = np.arange(bands, dtype="u8")
                    for i in range(ROWS_PER_BAND):
                        mix = mixed(mix * np.uint64(0x9E3779B97F4A7C15) + low[:, i])
                    buckets.append(mix.view("i8"))
                else:
                    buckets.append(np.empty(0, "i8"))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(buckets, pa.list_(pa.int64()))],
                                  ["doc_id", "text_key", "n_shingles", "set_key", "buckets"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sketch, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, buckets array<bigint>")


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    """``set_key`` and ``tokens`` (packed shingle hashes) of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in in_slices(batches):
            packed = [shingle_set(known.of(t.as_py()), words).tobytes() for t in batch.column(0)]
            yield pa.record_batch([pa.array([xxhash.xxh3_128_digest(p) for p in packed], pa.binary()),
                                   pa.array(packed, pa.binary())], ["set_key", "tokens"])

    return docs.select("text").mapInArrow(read, "set_key binary, tokens binary")


def _by_rare_shingles(sets: DataFrame, percent: int, run_dir: str) -> DataFrame:
    """``set_key`` and ``cluster`` of those ``sets`` that may be similar to another one of them.

    A set lacks at most ``100 - percent`` percent of its shingles in a similar
    one. So of that many and one more, the rarest first, both sets have one in
    common. Shingles that no other set has are the rarest and lead nowhere.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            own = [np.frombuffer(t, "i8") for t in batch.column(1).to_pylist()]
            sizes = np.array([len(t) for t in own], "i4")
            which = np.repeat(np.arange(len(own)), sizes)
            yield pa.record_batch([batch.column(0).take(pa.array(which)), pa.array(sizes[which]), pa.array(np.concatenate(own))],
                                  ["set_key", "n", "token"])

    tokens = sets.select("set_key", "tokens").mapInArrow(read, "set_key binary, n int, token long")
    common = tokens.groupBy("token").count().where("count > 1")
    shared = tokens.join(common, "token").groupBy("set_key").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_set(F.struct("count", "token"))).alias("shared"))
    wanted = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1 - (F.col("n") - F.size("shared"))
    rare = store(shared.where(wanted > 0).select("set_key", F.explode(F.slice("shared", F.lit(1), wanted)).alias("rare")).select(
        "set_key", "rare.token"), run_dir, "rare")
    leaders = rare.groupBy("token").agg(F.min("set_key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = rare.join(leaders, "token").select(F.col("set_key").alias("a"), F.col("leader").alias("b"))
    return components(near, run_dir, "parts").select(F.col("node").alias("set_key"), F.col("root").alias("cluster"))


def _tree_links(members: DataFrame, percent: int, *by: str) -> DataFrame:
    """Links ``a``, ``b`` between ``set_key`` values of one cluster, from the rows that each group of ``by`` holds."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.groupby("cluster", sort=False):
            keys = own["set_key"].to_numpy()
            known = pd.factorize(own["piece"])[0]
            tree = SignatureTree([np.frombuffer(t, "u8") for t in own["tokens"]], percent, known)
            out += [(keys[i], keys[j]) for i, j in tree.links()]
        return pd.DataFrame(out, columns=["a", "b"])

    return members.groupBy(*by).applyInPandas(join, "a binary, b binary")


def _grouped(docs: DataFrame, words: int, percent: int, run_dir: str | None) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``root`` (equal within a group; NULL without shingles) of each document."""
    run_dir = run_dir or new_run_dir(docs.sparkSession, "similarity")
    sketches = store(shingle_sketches(docs, words, percent), run_dir, "sketches")
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets"))
    places = classes.select("set_key", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("set_key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = places.join(shared, "bucket").select(F.col("set_key").alias("a"), F.col("leader").alias("b"))
    clusters = store(components(near, run_dir, "clusters").select(
        F.col("node").alias("set_key"), F.col("root").alias("cluster")), run_dir, "clusters")

    # Shingle sets of the clustered classes only, each read from one of its documents.
    chosen = clusters.join(classes.select("set_key", "first_id"), "set_key")
    texts = docs.select("doc_id", "text").join(
        chosen.select(F.col("first_id").alias("_id")).distinct(), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    sets = store(_shingles(texts, words), run_dir, "sets")

    many = clusters.groupBy("cluster").count().where(F.col("count") > MANY_SETS).select("cluster")
    chained = clusters.join(many, "cluster", "left_semi")
    if not many.isEmpty():
        parts = _by_rare_shingles(sets.join(chained, "set_key", "left_semi"), percent, run_dir)
        clusters = store(clusters.join(many, "cluster", "left_anti").select("set_key", "cluster").union(parts), run_dir, "clusters_apart")

    weight = clusters.join(classes.select("set_key", "n"), "set_key").groupBy("cluster").agg(
        F.sum("n").alias("weight"), F.count("*").alias("sets"))
    blocks = store(weight.select("cluster", "weight", F.ceil(F.greatest(
        F.col("weight") / BLOCK_SHINGLES, F.col("sets") / BLOCK_SETS)).cast("int").alias("blocks")), run_dir, "blocks")
    total = blocks.agg(F.sum("weight")).first()[0] or 0
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    places = clusters.join(blocks, "cluster").select("cluster", "set_key", "blocks", block.alias("block"))

    def members(which: str) -> DataFrame:
        return sets.join(places.where(which), "set_key").select("cluster", "set_key", "tokens", "blocks", "block")

    bins = max(1, math.ceil(total / BLOCK_SHINGLES))
    small = members("blocks = 1").withColumn("piece", F.col("set_key")).withColumn(
        "bin", F.pmod(F.xxhash64("cluster"), F.lit(bins)))
    large = store(members("blocks > 1").withColumn("piece", F.col("set_key")), run_dir, "large")
    meets_first = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = store(_tree_links(small, percent, "bin").union(
        _tree_links(large.withColumn("tile", F.explode(meets_first)), percent, "cluster", "tile")), run_dir, "links")
    roots = components(links, run_dir, "groups_first")

    # Large clusters still in pieces: every two further blocks meet, knowing what is connected.
    pieces = large.drop("piece").join(roots.select(F.col("node").alias("set_key"), F.col("root")), "set_key", "left").select(
        *[c for c in large.columns if c != "piece"], F.coalesce("root", "set_key").alias("piece"))
    apart = pieces.groupBy("cluster").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where(
        "low != high").select("cluster")
    if not apart.isEmpty():
        partner = F.explode(F.sequence(F.lit(1), F.col("blocks") - 1))
        pairs = pieces.join(apart, "cluster", "left_semi").where("block > 0").select("*", partner.alias("other")).select(
            *pieces.columns, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        links = store(links.union(_tree_links(pairs.where("i != j"), percent, "cluster", "i", "j")), run_dir, "links_all")
        roots = components(links, run_dir, "groups_all")

    named = sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(
        roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    return store(named.select("doc_id", "text_key", "n_shingles", F.coalesce("root", "set_key").alias("root")),
                 run_dir, "grouped")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, run_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their sets of distinct ``words``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Shorter
    texts count as a single shingle. A NULL text or one without words has no
    shingle and stays alone. Repeated rows stay repeated. A NULL ``doc_id`` is
    kept and never names a group, unless nothing else is in it.
    """
    grouped = _grouped(docs, words, percent, run_dir)
    heads = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(heads, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, run_dir: str | None = None) -> DataFrame:
    """``docs`` with only one document of each group of :func:`similar_groups`: that with the smallest ``doc_id``.

    NULL ids come last. Of exact repeats of the chosen row one stays.
    Documents without words are in no group and all stay.
    """
    grouped = _grouped(docs, words, percent, run_dir)
    id_, key, nulls = free_names(docs, "kept_id", "text_key", "no_id")
    first = F.min(F.struct(F.isnull("doc_id").alias(nulls), F.col("doc_id").alias(id_), F.col("text_key").alias(key)))
    kept = grouped.where("root is not null").groupBy("root").agg(first.alias("first")).select(f"first.{id_}", f"first.{key}")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    chosen = keyed.join(kept.withColumnRenamed(key, f"{key}_"), F.col("doc_id").eqNullSafe(F.col(id_)) & (
        F.col(key) == F.col(f"{key}_")), "left_semi").dropDuplicates(["doc_id", key])
    wordless = keyed.where(F.coalesce("text", F.lit("")).rlike(r"^[ \t-\r]*$"))
    return chosen.union(wordless).select(*docs.columns)
