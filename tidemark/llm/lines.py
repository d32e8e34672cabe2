"""Deletes runs of lines that occurred before, found with a suffix array over line numbers.

Every non-blank line is a symbol, and every document a sequence of symbols. As
in a suffix array built by prefix doubling, each position gets an order number
for the 1, 2, 4, ... lines that begin there; the next round orders pairs of
numbers. Positions whose next lines occur nowhere else have their final place
and leave, so the rounds work on repeated material only.

Positions that agree on their first L lines are an interval of that array with
a common prefix of L. Two overlapping order numbers identify it for any L.
What has to be looked up are, for each line, the shortest runs of at least
``min_words`` words that begin and that end there: together they cover exactly
the maximal repeated runs of that many words. As a line has a word at least,
the rounds end at ``min_words`` lines, however long the repeats are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from tidemark.llm.common import free_names, in_slices, new_run_dir, store

MIN_WORDS = 20


def document_key(docs: DataFrame) -> Column:
    """Bytes that sort documents by ``doc_id`` (whole numbers by value; NULL last), then by a hash of their text."""
    text = F.unhex(F.lpad(F.hex(F.xxhash64("text")), 16, "0"))
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        number = F.col("doc_id").cast("long").bitwiseXOR(F.lit(-2 ** 63))
        own = F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(number), 16, "0")))
    else:
        own = F.concat(F.unhex(F.lit("00")), F.col("doc_id").cast("string").cast("binary"), F.unhex(F.lit("00")))
    return F.concat(F.coalesce(own, F.unhex(F.lit("01"))), text)


def _line_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            docs, places, high, low, ahead, back = [], [], [], [], [], []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = [x for x in (text or "").split("\n") if x.strip()]
                if not own:
                    continue
                # Words up to and with each line; "ahead" lines from here, or "back" lines up to here, hold enough.
                upto = np.cumsum([0, *(len(x.split()) for x in own)])
                n = np.arange(len(own))
                end = np.searchsorted(upto, upto[:-1] + min_words)
                start = np.searchsorted(upto, upto[1:] - min_words, "right") - 1
                ahead.append(np.where(end <= len(own), end - n, 0))
                back.append(np.where(start >= 0, n + 1 - start, 0))
                docs += [doc] * len(own)
                places.append(n)
                both = np.frombuffer(b"".join(xxhash.xxh3_128_digest(x) for x in own), "i8").reshape(-1, 2)
                high.append(both[:, 0])
                low.append(both[:, 1])
            joined = [np.concatenate(x).astype(t) if x else np.empty(0, t) for x, t in (
                (places, "i4"), (high, "i8"), (low, "i8"), (ahead, "i4"), (back, "i4"))]
            yield pa.record_batch([pa.array(docs, pa.binary()), *map(pa.array, joined)],
                                  ["doc", "place", "a", "b", "ahead", "back"])
    return rows


def _ordered(pairs: DataFrame, run_dir: str, name: str) -> DataFrame:
    """``doc``, ``place`` and the order number ``rank`` of its pair (``a``, ``b``), for pairs that occur more than once."""
    repeated = pairs.groupBy("a", "b").count().where("count > 1").select("a", "b")
    # Numbers grow along the range-partitioned, sorted pairs. Stored, because they depend on where the ranges are cut.
    ranks = store(repeated.repartitionByRange("a", "b").sortWithinPartitions("a", "b").withColumn(
        "rank", F.monotonically_increasing_id()), run_dir, f"{name}_ranks")
    return store(pairs.join(ranks, ["a", "b"]).select("doc", "place", "rank"), run_dir, name)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, run_dir: str | None = None) -> DataFrame:
    """Runs of lines to delete: ``doc`` (order key), ``start`` (among the non-blank lines) and ``lines``."""
    run_dir = run_dir or new_run_dir(docs.sparkSession, "lines")
    lines = store(docs.select(document_key(docs), "text").mapInArrow(
        _line_rows(min_words), "doc binary, place int, a long, b long, ahead int, back int"), run_dir, "lines")
    ranks = _ordered(lines.select("doc", "place", "a", "b"), run_dir, "order_1")
    # Runs to look up: only where the first line is repeated at all.
    known = lines.join(ranks, ["doc", "place"], "left_semi")
    runs = store(known.where("ahead > 0").select("doc", F.col("place").alias("start"), F.col("ahead").alias("lines")).union(
        known.where("back > 0").select("doc", F.expr("place + 1 - back"), "back")).distinct(), run_dir, "runs")
    found, size = None, 1
    while True:
        first = ranks.select("doc", F.col("place").alias("start"), F.col("rank").alias("r1"))
        last = ranks.select("doc", F.col("place").alias("tail"), F.col("rank").alias("r2"))
        own = runs.where(f"lines >= {size} and lines < {2 * size}").withColumn("tail", F.col("start") + F.col("lines") - size)
        keyed = own.join(first, ["doc", "start"]).join(last, ["doc", "tail"]).withColumn(
            "at", F.concat("doc", F.unhex(F.lpad(F.hex("start"), 8, "0"))))
        earliest = keyed.groupBy("lines", "r1", "r2").agg(F.min("at").alias("earliest"), F.count("*").alias("n")).where("n > 1")
        later = keyed.join(earliest, ["lines", "r1", "r2"]).where("at > earliest").select("doc", "start", "lines")
        found = later if found is None else found.union(later)
        if 2 * size > min_words:
            return found
        ahead = ranks.select("doc", (F.col("place") - size).alias("place"), F.col("rank").alias("b"))
        size *= 2
        ranks = _ordered(ranks.withColumnRenamed("rank", "a").join(ahead, ["doc", "place"]), run_dir, f"order_{size}")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, run_dir: str | None = None) -> DataFrame:
    """``docs`` without the lines of later copies, and with ``lines_removed`` (long).

    A line goes when it lies in a run of consecutive non-blank lines with at
    least ``min_words`` words that also occurs at an earlier place: in a
    document with a smaller ``doc_id`` (NULL counts as largest), or earlier in
    the same one. Rows with equal ``doc_id`` and text are one document and are
    edited alike. A NULL text stays NULL; a text that loses all lines becomes
    empty. All columns are kept, but for a former ``lines_removed``.
    """
    runs = repeated_runs(docs, min_words, run_dir)
    key, gone = free_names(docs, "doc", "runs")
    edits = runs.groupBy("doc").agg(F.collect_set(F.struct("start", "lines")).alias(gone)).withColumnRenamed("doc", key)
    names = [c for c in docs.columns if c.lower() != "lines_removed"]
    at = names.index("text")
    joined = docs.withColumn(key, document_key(docs)).join(edits, key, "left").select(*names, gone)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, removed = [], []
            for text, own in zip(batch.column(at), batch.column(len(names)), strict=True):
                kept, count = (without(text.as_py(), own.as_py()) if own.is_valid else (text.as_py(), 0))
                texts.append(kept)
                removed.append(count)
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:-1]]
            yield pa.record_batch([*columns, pa.array(removed, pa.int64())], [*names, "lines_removed"])

    return joined.mapInArrow(edit, StructType([*[docs.schema[c] for c in names], StructField("lines_removed", LongType())]))


def without(text: str, runs: list[dict]) -> tuple[str, int]:
    """``text`` without the given runs of its non-blank lines, and how many lines went; nothing but blanks is left as empty."""
    gone = {i for r in runs for i in range(r["start"], r["start"] + r["lines"])}
    kept, place = [], -1
    for line in text.split("\n"):
        place += bool(line.strip())
        if not line.strip() or place not in gone:
            kept.append(line)
    return ("\n".join(kept) if any(map(str.strip, kept)) else ""), len(gone)
