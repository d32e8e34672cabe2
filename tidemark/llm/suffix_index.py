"""Removes passages that occurred before, byte for byte, with a growing family of suffix arrays.

A suffix array puts equal passages side by side, but one over every byte would
be many times larger than the texts. This one holds a sample. In each stretch
of ``length`` bytes, the 32 bytes with the smallest hash are the anchor. Equal
stretches have equal anchors, and neighbouring stretches mostly share one, so
each anchor stands for a run of them. A batch's array has one row per run,
ordered by the anchor and then by the whole run.

A scan over the array finds runs equal to an earlier one side by side. Where an
anchor's runs differ, a passage may begin or end within them, and their
stretches are compared one by one. A cut between two tasks can hide a
neighbour; the runs at a cut are therefore compared that way too.

A new batch is merged with the arrays of earlier ones while it is scanned.
Arrays of equal size become one, so n batches are held in about log n arrays.
Two different stretches with the same anchor are taken as equal with a chance
of about one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tidemark.llm.common import free_names, in_slices, new_run_dir, store

LENGTH, ANCHOR, HALF = 100, 32, 64
# Bytes that a task hashes at a time: few enough for the hashes (8 bytes each) to stay in a core's cache.
SLICE_BYTES = 150_000
ORDER = ["anchor", "run", "doc_id", "start"]
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("stop", LongType())]))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0xC2B2AE3D27D4EB4F) + b
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def _hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ANCHOR and of the HALF bytes that begin at each place."""
    own, size, found = text.astype("u8") + np.uint64(1), 1, {}
    while size < HALF:
        own, size = _mixed(own[:-size], own[size:]), 2 * size
        found[size] = own
    return found[ANCHOR], found[HALF]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values that begin at each place."""
    size, own = 1, values
    while 2 * size <= width:
        own, size = np.minimum(own[:-size], own[size:]), 2 * size
    rest = width - size
    return np.minimum(own[:len(own) - rest], own[rest:])


def _joined(pieces: Iterator[tuple[int, int, bytes]], length: int, size_limit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces (document, place in it, bytes) joined up to a bounded size.

    Yields the bytes, and for each stretch of ``length`` that lies within a
    piece its place in these bytes, its document and its place there.
    """
    held, size = [], 0

    def joined() -> tuple[np.ndarray, ...]:
        lengths = np.array([len(p[2]) for p in held])
        begins = np.cumsum(lengths) - lengths
        counts = lengths - length + 1
        piece = np.repeat(np.arange(len(held)), counts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        docs, starts = (np.array([p[i] for p in held], "i8")[piece] for i in (0, 1))
        return np.frombuffer(b"".join(p[2] for p in held), "u1"), begins[piece] + within, docs, starts + within

    for doc, start, text in pieces:
        # A piece of a long text repeats the end of the one before, so that each stretch lies in one piece.
        for at in range(0, len(text) - length + 1, size_limit):
            held.append((doc, start + at, text[at:at + size_limit + length - 1]))
            size += len(held[-1][2])
            if size >= size_limit:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def runs_of(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The sampled suffixes of ``docs``: ``anchor``, ``run`` (hashes), ``doc_id``, ``start`` and ``count`` of its stretches."""
    slice_bytes = SLICE_BYTES

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = batch.column(0).to_numpy()
            texts = ((n, 0, t.encode()) for n, t in enumerate(batch.column(1).to_pylist()))
            for text, place, doc, start in _joined(texts, length, slice_bytes):
                anchors, halves = _hashes(text)
                bits = np.uint64(len(text).bit_length())
                ordered = (anchors >> bits << bits) | np.arange(len(anchors), dtype="u8")
                at = (_smallest(ordered, length - ANCHOR + 1)[place] & ((np.uint64(1) << bits) - np.uint64(1))).astype("i8")
                first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | (np.diff(place) != 1))))
                count = np.diff(np.append(first, len(place)))
                begin = place[first]
                end = begin + count - 1 + length - HALF
                # Three halves cover all bytes of the run.
                whole = _mixed(_mixed(halves[begin], halves[np.minimum(begin + HALF, end)]), _mixed(halves[end], count.astype("u8")))
                yield pa.record_batch([pa.array(anchors[at[first]].view("i8")), pa.array(whole.view("i8")), pa.array(ids[doc[first]]),
                                       pa.array(start[first].astype("i4")), pa.array(count.astype("i4"))], [*ORDER, "count"])

    return docs.select(F.col("doc_id").cast("long"), "text").dropna().mapInArrow(
        sample, "anchor long, run long, doc_id long, start int, count int")


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether all columns equal those of the row before; the first has none."""
    same = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return np.concatenate((np.zeros(min(1, len(columns[0])), bool), same))


def _scanned(array: DataFrame, since: int) -> DataFrame:
    """Runs of documents from ``since`` on that equal an earlier one (``copy``), and runs whose stretches need comparing."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, run, doc, start, _ = (c.to_numpy() for c in batch.columns)
            if not len(anchor):
                continue
            row, same = np.arange(len(anchor)), _same_as_before(anchor, run)
            first = np.maximum.accumulate(np.where(same, 0, row))
            # A repeated table row is not a copy of itself.
            again = (doc == doc[first]) & (start == start[first])
            copy = same & ~again
            group = np.cumsum(~_same_as_before(anchor)) - 1
            new = doc >= since
            differ = (np.bincount(group[~same]) > 1) & (np.bincount(group, new) > 0)
            differ[[0, -1]] = True
            told = (copy & new) | (~same & differ[group])
            yield pa.record_batch([*batch.columns[2:], pa.array(copy)], ["doc_id", "start", "count", "copy"]).filter(pa.array(told))

    return array.select(*ORDER, "count").mapInArrow(scan, "doc_id long, start int, count int, copy boolean")


def _later_stretches(docs: DataFrame, runs: DataFrame, length: int, run_dir: str, name: str) -> DataFrame:
    """``doc_id`` and ``start`` of the stretches within ``runs`` that equal an earlier one there."""
    own = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "count")).alias("runs"))

    slice_bytes = SLICE_BYTES

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 100):
            ids, texts, wanted = (c.to_pylist() for c in batch.columns)
            pieces = ((i, r["start"], text[r["start"]:r["start"] + r["count"] + length - 1])
                      for i, text, rs in zip(ids, (t.encode() for t in texts), wanted, strict=True) for r in rs)
            for text, place, doc, start in _joined(pieces, length, slice_bytes):
                halves = _hashes(text)[1]
                end = halves[place + length - HALF]
                # Both halves are in the first hash; half of the second one's bits more tell stretches apart that agree in it.
                yield pa.record_batch([pa.array(_mixed(halves[place], end).view("i8")),
                                       pa.array((end >> np.uint64(32)).astype("u4").view("i4")), pa.array(doc),
                                       pa.array(start.astype("i4"))], ORDER)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches after the first of their kind; a task's first row and last kind are told apart, for its neighbours."""
        task, kind, origin, last = TaskContext.get().partitionId(), None, None, None
        for batch in batches:
            a, b, doc, start = (c.to_numpy() for c in batch.columns)
            if not len(a):
                continue
            same = _same_as_before(a, b)
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(a))))
            before_doc, before_start = doc[first], start[first]
            if kind is None:
                yield pa.record_batch([batch.column(i).slice(0, 1) for i in range(4)] + [pa.array([task]), pa.array([0])], names)
            elif kind == (a[0], b[0]):
                own = first == 0
                same[own], before_doc[own], before_start[own] = True, origin[0], origin[1]
            copies = same & ((doc != before_doc) | (start != before_start))
            kind, origin = (a[-1], b[-1]), (before_doc[-1], before_start[-1])
            last = batch.slice(len(a) - 1)
            found = batch.filter(pa.array(copies))
            yield pa.record_batch([*found.columns, pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.int64())], names)
        if last is not None:
            yield pa.record_batch([*last.columns, pa.array([task]), pa.array([1])], names)

    names = [*ORDER, "task", "end"]
    hashed = docs.select(F.col("doc_id").cast("long"), "text").join(own, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        stretches, "anchor long, run int, doc_id long, start int")
    found = store(hashed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(
        later, "anchor long, run int, doc_id long, start int, task long, end long"), run_dir, f"{name}_stretches")
    before = Window.orderBy("task", "end")
    first = found.where("task is not null").select("*", *[F.lag(c).over(before).alias(f"last_{c}") for c in ORDER]).where(
        "end = 0 and anchor = last_anchor and run = last_run and (doc_id != last_doc_id or start != last_start)")
    return found.where("task is null").select("doc_id", "start").union(first.select("doc_id", "start"))


class SuffixIndex:
    """Suffix arrays of all batches added so far; see the module's text."""

    def __init__(self, run_dir: str, length: int = LENGTH):
        if not HALF <= length <= 112:
            raise ValueError("length must lie within 64 and 112")
        self.run_dir, self.length = run_dir, length
        self.arrays: list[tuple[int, DataFrame]] = []
        self.docs: list[DataFrame] = []

    def _sorted(self, runs: DataFrame) -> DataFrame:
        return runs.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)

    def add(self, docs: DataFrame, since: int, last: bool = False) -> DataFrame:
        """Spans (``doc_id``, ``start``, ``stop``) of ``docs`` whose stretches all occurred before.

        ``docs`` need ``doc_id`` and ``text``; their ids start at ``since``
        and lie above those of all earlier batches. Without ``last``, the
        batch joins the index for those to come.
        """
        name = f"batch_{len(self.docs)}"
        runs, earlier = runs_of(docs, self.length), [a for _, a in self.arrays]
        if not last:
            runs = store(self._sorted(runs), self.run_dir, name)
        # A stored array alone is in order already.
        array = runs if not last and not earlier else self._sorted(reduce(DataFrame.union, [runs, *earlier]))
        self.docs.append(docs.select("doc_id", "text"))
        found = store(_scanned(array, since), self.run_dir, f"{name}_found")
        later = _later_stretches(reduce(DataFrame.union, self.docs), found.where("not copy"), self.length, self.run_dir, name)
        if not last:
            size = 1
            while self.arrays and self.arrays[-1][0] == size:
                runs = store(self._sorted(runs.union(self.arrays.pop()[1])), self.run_dir, f"{name}_with_{2 * size}")
                size *= 2
            self.arrays.append((size, runs))
        spans = found.where("copy").select("doc_id", "start", F.col("count").alias("stretches")).union(
            later.where(F.col("doc_id") >= since).select("doc_id", "start", F.lit(1)))
        return spans.select("doc_id", F.col("start").cast("long").alias("start"), (
            F.col("start") + F.col("stretches") + F.lit(self.length - 1)).cast("long").alias("stop"))


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """The same bytes as spans that neither overlap nor touch, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist(), strict=True))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans merged, so that few are left to join with its text."""
    for batch in batches:
        spans = [[{"start": a, "stop": b} for a, b in merged_spans(*(own.values.field(i).to_numpy() for i in range(2)))]
                 for own in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(spans, batch.schema.field(1).type)], batch.schema.names)


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, batches: int = 2, run_dir: str | None = None) -> DataFrame:
    """``docs`` with ``removed`` (spans of UTF-8 bytes) and ``kept`` (the other bytes).

    A byte goes when a stretch of ``length`` bytes around it also starts at an
    earlier place: in a document with a smaller ``doc_id`` (whole numbers), or
    earlier in the same one. All is judged on the texts as given. Documents
    are added in ``batches`` of about equal numbers.

    Rows with equal ``doc_id`` and text are one document and are edited alike;
    so ids must not stand for different texts. A row without ``doc_id`` has no
    place in the order: it takes no part and stays whole. A NULL text counts
    as empty. All columns are kept, but for former ``removed`` and ``kept``.
    """
    index = SuffixIndex(run_dir or new_run_dir(docs.sparkSession, "suffix_index"), length)
    cuts = docs.select(F.percentile_approx("doc_id", [n / batches for n in range(1, batches)] or [1.0])).first()[0] or []
    cuts = [-2 ** 63, *sorted(set(cuts[:batches - 1]))]
    found = None
    for n, low in enumerate(cuts):
        part = docs.where(F.col("doc_id") >= low)
        part = part.where(F.col("doc_id") < cuts[n + 1]) if n + 1 < len(cuts) else part
        spans = index.add(part, low, last=n + 1 == len(cuts))
        found = spans if found is None else found.union(spans)
    key, own = free_names(docs, "edited", "spans")
    edits = found.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list(F.struct("start", "stop")).alias(own))
    edits = store(edits.mapInArrow(_merged, edits.schema), index.run_dir, "edits")
    names = [c for c in docs.columns if c.lower() not in ("removed", "kept")]
    at = names.index("text")
    joined = docs.join(edits, docs["doc_id"] == edits[key], "left").select(*[docs[c] for c in names], own)

    def edit(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(parts):
            removed, kept = [], []
            for text, gone in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                text, gone = (text or "").encode(), gone or []
                ends = [0, *(x for span in gone for x in span.values()), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
                removed.append(gone)
            yield pa.record_batch([*batch.columns[:-1], pa.array(removed, batch.schema.field(len(names)).type), pa.array(kept, pa.binary())],
                                  [*names, "removed", "kept"])

    return joined.mapInArrow(edit, StructType([*[docs.schema[c] for c in names], StructField("removed", _SPANS),
                                               StructField("kept", BinaryType())]))
