"""The training-data operators applied to the shared text tables; each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    hard_negatives,
    impact_search,
    language,
    lines,
    packing,
    personal_data,
    prefix_trie,
    secrets,
    sharding,
    similarity,
    suffix_index,
    warc,
)
from tidemark.llm.common import new_run_dir, table
from tidemark.llm.spans import listed


def _count(spans: str, field: str, value: str) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token piece of every document lies in the packed training sequences."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return similarity.similar_groups(table(spark, tables_dir, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from fitting."""
    docs = table(spark, tables_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    docs = docs.select("doc_id", "text", "lang", F.coalesce(fold == 1, F.lit(False)).alias("held_out"))
    dictionaries = language.fit_dictionaries(docs.where("not held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), dictionaries)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without line runs of 20 words or more that an earlier place has too."""
    return lines.drop_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, and where."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with a digest of those of the four basic kinds."""
    basic = ["email", "ip", "card", "phone"]
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [_count("findings", "kind", k).alias(f"n_{k}") for k in basic]
    base = F.filter("findings", lambda s: s["kind"].isin(basic))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"), F.transform("findings", lambda s: s["score"]).alias("scores"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, and how many look live or are widely copied; a document is a repository of its source."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    found = secrets.find_secrets(docs, repository="doc_id", owner="source")
    return found.select("doc_id", *[_count("secrets", "kind", k).alias(f"n_{k}") for k in secrets.PATTERNS],
                        F.sha2(listed(F.col("secrets")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        *[_count("secrets", "verdict", v).alias(f"n_{v}") for v in ("live", "spread", "copied")])


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, out of 256."""
    docs = table(spark, tables_dir, "documents")
    shards = [f"shard-{i:03d}" for i in range(256)]
    return sharding.assign_shards(docs, "doc_id", shards).select("doc_id", "source", "n_chars", "slot", "shard")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives it was written to."""
    archives = warc.write_archives(table(spark, tables_dir, "pages"), new_run_dir(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    vectors = table(spark, tables_dir, "embeddings").select(
        "vec_id", impact_search.whole_numbers("embedding", 256).alias("vector"))
    return impact_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh label is moved on by one, so that labels are noisy."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").select(
        "vec_id", label.alias("label"), impact_search.whole_numbers("embedding", 256).alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of openings; up to three first turns of every conversation are those of the first one of its twenty."""
    own = prefix_trie.conversation_turns(table(spark, tables_dir, "conversations"))
    first = own.select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, 3).alias("opening"))
    taken = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(4)).cast("int")
    opening = F.when(F.col("opening").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("opening", F.lit(1), taken))
    rebuilt = own.join(first, F.col("first_id") == F.col("conv_id") - F.col("conv_id") % 20, "left").select(
        "conv_id", F.concat(opening, F.slice("turns", taken + 1, F.size("turns"))).alias("turns"))
    nodes, ends = prefix_trie.build_trie(rebuilt)
    values = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ended = nodes.where("ends is not null").join(prefix_trie.listed_digests(ends), "ends")
    return nodes.where("ends is null").select(*values, F.sha2(F.lit("").cast("binary"), 256).alias("ends_sha256")).union(
        ended.select(*values, "digest"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    docs = suffix_index.drop_repeated_bytes(table(spark, tables_dir, "documents").select("doc_id", "text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", length.alias("n_bytes"), (length - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
