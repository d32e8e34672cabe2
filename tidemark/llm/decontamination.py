"""Finds benchmark passages in documents, also where some of their words were replaced.

Spaced seeds: each mask hashes a window of words but ignores fixed positions
in it, so a replaced word there doesn't change the hash. Hashes of all windows
of the benchmark meet those of all windows of every document. Around each hit
the passage and the document are compared word by word along the same offset,
and the longest stretch that mostly agrees decides. Items of a few words are
looked for as exact phrases.

The benchmark is read in blocks of bounded size; each block travels to the
documents, which are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import release_memory
from tidemark.llm.shingles import mixed

# 1: the word counts, 0: any word may stand there. Each keeps six words; together they hit every stretch of MIN_WORDS
# or more words of which PERCENT agree.
MASKS = ("111111", "11011011", "1101001101", "1010110011", "1110010101")
# The same for whole items of SHORTEST to MIN_WORDS - 1 words, in which fewer words in a row stay unchanged.
SHORT_MASKS, SHORTEST = ("1111", "110011"), 6
# A document is contaminated by a stretch of this many words (or a whole shorter item), of which this percentage agree.
MIN_WORDS, PERCENT = 13, 80
BLOCK_CHARS, COMPARED_WORDS = 20_000_000, 2_000_000

_BLANKS = bytes.maketrans(bytes(c for c in range(128) if not chr(c).isalnum()),
                          b" " * sum(not chr(c).isalnum() for c in range(128)))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII characters other than letters and digits part them."""
    return (text or "").lower().encode().translate(_BLANKS).split()


def _window_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    n = max(0, len(words) - len(mask) + 1)
    total = np.zeros(n, "u8")
    for i in (i for i, bit in enumerate(mask) if bit == "1"):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[i:i + n]
    return mixed(total)


def longest_agreements(same: np.ndarray, last: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest stretch in each part of ``same`` with at least ``percent`` of its flags set.

    It begins and ends with a set flag; of equally long ones the first counts,
    and a part without flags gives length 0. ``last`` are the places where the
    parts end; the flags there belong to none.
    """
    steps = np.where(same, 100 - percent, -percent)
    # No stretch can make up for the step between two parts.
    steps[last] = -101 * (np.diff(last, prepend=-1).max() + 1)
    balance = np.concatenate(([0], np.cumsum(steps)))
    # For each start, the last end with no lower balance: search the running maximum from the right.
    ends = np.concatenate(([False], same))
    best_after = np.maximum.accumulate(np.where(ends, balance, -np.iinfo("i8").max)[::-1])[::-1]
    place = np.arange(len(same))
    length = np.where(same, np.searchsorted(-best_after, -balance[:-1], "right") - 1 - place, 0)
    # The longest and then the first of each part, in one number.
    best = np.maximum.reduceat(length * len(same) + (len(same) - 1 - place), np.append(0, last[:-1] + 1))
    return len(same) - 1 - best % len(same), best // len(same)


class SeedIndex:
    """Window hashes of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        split = [plain_words(text) for _, text in items]
        self.ids = [i for i, _ in items]
        self.number = {w: k for k, w in enumerate(dict.fromkeys(w for own in split for w in own), 1)}
        items = [np.array([self.number[w] for w in own], "u4") for own in split]
        # Items are laid out with gaps, which no window of known words can span.
        self.gap = np.zeros(max(map(len, MASKS)), "u4")
        self.flat = np.concatenate([self.gap, *(x for own in items for x in (own, self.gap))])
        self.words = np.array([len(own) for own in items], "i8")
        self.first = np.cumsum([len(self.gap), *(self.words + len(self.gap))])[:-1]
        self.tables = []
        # Which items each mask is for: those of a few words have one of their own length.
        masks = [(mask, self.words >= SHORTEST) for mask in MASKS]
        masks += [(mask, (self.words >= SHORTEST) & (self.words < MIN_WORDS)) for mask in SHORT_MASKS]
        masks += [("1" * n, self.words == n) for n in range(1, SHORTEST)]
        for mask, meant in masks:
            if not meant.any():
                continue
            whole = np.flatnonzero(self.counted(self.flat, mask))
            whole = whole[meant[np.searchsorted(self.first, whole, "right") - 1]]
            if not len(whole):
                continue
            # Half of each hash is kept: the words are compared afterwards anyway.
            hashes = (_window_hashes(self.flat, mask)[whole] >> np.uint64(32)).astype("u4")
            order = np.argsort(hashes, kind="stable")
            bits = min(32, max(16, len(order).bit_length() + 4))
            present = np.zeros(1 << bits, bool)
            present[hashes >> np.uint32(32 - bits)] = True
            self.tables.append((mask, hashes[order], whole[order].astype("i4"), np.packbits(present), np.uint32(32 - bits)))

    @staticmethod
    def counted(words: np.ndarray, mask: str) -> np.ndarray:
        """Windows whose counted words are all known."""
        n = max(0, len(words) - len(mask) + 1)
        return np.logical_and.reduce([words[i:i + n] > 0 for i, bit in enumerate(mask) if bit == "1"])

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Rows (item, place in ``words`` where the item would begin, where the window begins) that a mask points at."""
        found = [np.empty((0, 3), "i8")]
        for mask, hashes, places, present, shift in self.tables:
            own = (_window_hashes(words, mask) >> np.uint64(32)).astype("u4")
            bit = own >> shift
            at = np.flatnonzero(present[bit >> np.uint32(3)] & (np.uint8(128) >> (bit & np.uint32(7)).astype("u1")))
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            count = high - low
            at = np.repeat(at, count)
            inner = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
            place = places[np.repeat(low, count) + inner].astype("i8")
            item = np.searchsorted(self.first, place, "right") - 1
            found.append(np.stack([item, at - (place - self.first[item]), at], axis=1))
        return np.concatenate(found)


_last_index: dict[str, SeedIndex] = {}


def _seeds(items: Broadcast) -> SeedIndex:
    """The index of a block; a worker keeps the last one for its next tasks."""
    name, rows = items.value
    if name not in _last_index:
        _last_index.clear()
        _last_index[name] = SeedIndex(rows)
    return _last_index[name]


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """A name and rows (item_id, text) of the benchmark, in blocks of about ``BLOCK_CHARS`` characters, sent to all executors."""
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        ordered = sorted(map(tuple, rows), key=lambda r: (r[1], str(r[0])))
        yield benchmark.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, ordered))


def _in_slices(index: SeedIndex, texts: pa.Array, min_words: int, percent: int) -> list[tuple]:
    """What :func:`_matches` finds in all ``texts``, a few hundred at a time to bound memory."""
    return [row for start in range(0, len(texts), 500)
            for row in _matches(index, texts.slice(start, 500).to_pylist(), start, min_words, percent)]


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document row and benchmark item that it holds a passage of; clean documents give none.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``words`` (the stretch
    in the document, in words) and ``words_equal``. An item counts when all of
    it stands in the document with ``percent`` of its words unchanged, or at
    least ``min_words`` consecutive words of it do, the first and last of them
    unchanged. Items of fewer than six words only count as they are; leave out
    those that say too little to tell a leak. Of several such stretches the
    longest is told, and of equally long ones the first. NULL and empty texts,
    in either table, match nothing; repeated rows are reported each.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, words long, words_equal long"

    def search(items: Broadcast) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _seeds(items)
            ids = pa.array(index.ids)
            for batch in batches:
                rows = np.array(_in_slices(index, batch.column(1), min_words, percent), "i8").reshape(-1, 5)
                if len(rows):
                    yield pa.record_batch([batch.column(0).take(pa.array(rows[:, 0])), ids.take(pa.array(rows[:, 1])),
                                           *map(pa.array, rows[:, 2:].T.copy())],
                                          ["doc_id", "item_id", "first_word", "words", "words_equal"])

        return docs.select("doc_id", "text").mapInArrow(compare, schema)

    return reduce(DataFrame.union, map(search, _benchmark_blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the rows for which :func:`contaminated` finds a passage."""
    at = docs.columns.index("text")

    def clean(rows: DataFrame, items: Broadcast) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _seeds(items)
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[[row[0] for row in _in_slices(index, batch.column(at), min_words, percent)]] = False
                yield batch.filter(pa.array(kept))
            release_memory()

        return rows.mapInArrow(keep, docs.schema)

    return reduce(clean, _benchmark_blocks(benchmark), docs)


def _matches(index: SeedIndex, texts: list[str | None], start: int, min_words: int, percent: int) -> list[tuple]:
    """Rows (document number, item number, first word, words, equal words): the longest stretch for each pair."""
    parts, begins, at = [index.gap], [], len(index.gap)
    for text in texts:
        split = plain_words(text)
        own = np.fromiter(map(index.number.get, split, repeat(0)), "u4", len(split))
        begins.append(at)
        parts += [own, index.gap]
        at += len(own) + len(index.gap)
    words, begin = np.concatenate(parts), np.array(begins)
    end = np.append(begin[1:], len(words)) - len(index.gap)
    # The document is the one that holds the window: the item may reach past it on both sides.
    hits = index.hits(words)
    hits[:, 2] = np.searchsorted(begin, hits[:, 2], "right") - 1
    hits = np.unique(hits, axis=0)
    found = [np.empty((0, 5), "i8")]
    # Bounded by the number of words compared at a time.
    cost = np.cumsum(index.words[hits[:, 0]] + 1)
    for group in np.split(hits, np.flatnonzero(np.diff(cost // COMPARED_WORDS)) + 1):
        if len(group):
            found.append(_compared(index, words, begin, end, group, min_words, percent))
    rows = np.concatenate(found)
    # The longest stretch of each document and item, then the first.
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 3], rows[:, 1], rows[:, 0]))]
    first = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[:len(rows)]
    rows[:, 0] += start
    return [tuple(r) for r in rows[first].tolist()]


def _compared(index: SeedIndex, words: np.ndarray, begin: np.ndarray, end: np.ndarray, hits: np.ndarray, min_words: int,
              percent: int) -> np.ndarray:
    """Rows (document, item, first word, words, equal words) for the hits whose passage counts."""
    item, place, doc = hits.T
    low, high = np.maximum(place, begin[doc]), np.minimum(place + index.words[item], end[doc])
    item, place, doc, low, high = (x[high > low] for x in (item, place, doc, low, high))
    if not len(item):
        return np.empty((0, 5), "i8")
    # All compared words one after another, with a gap behind each hit.
    sizes = high - low + 1
    last = np.cumsum(sizes) - 1
    starts = last + 1 - sizes
    inner = np.arange(last[-1] + 1) - np.repeat(starts, sizes)
    inner[last] = 0
    same = words[np.repeat(low, sizes) + inner] == index.flat[np.repeat(index.first[item] + low - place, sizes) + inner]
    same[last] = False
    equal = np.concatenate(([0], np.cumsum(same)))
    at, length = longest_agreements(same, last, percent)
    all_equal = equal[last] - equal[starts]
    needed = np.where(index.words[item] < SHORTEST, 100, percent)
    whole = (high - low == index.words[item]) & (100 * all_equal >= needed * index.words[item])
    at, length = np.where(whole, starts, at), np.where(whole, high - low, length)
    rows = np.stack([doc, item, low - begin[doc] + at - starts, length, equal[at + length] - equal[at]], axis=1)
    return rows[whole | (length >= min_words)]
