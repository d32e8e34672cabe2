"""Packs token pieces into fixed-length training sequences with as little padding as possible.

Lengths are whole numbers up to the capacity, so however many pieces there
are, the packing problem is fully described by a count per length: at most
``capacity`` numbers. Those counts are summed by Spark and solved on the
driver in two steps: dominance reduction fixes every small set of pieces that
no other choice can beat (after Martello and Toth), then best-fit decreasing
places the remainder. The solution is a list of segments ("of the pieces of
length L, numbers a to b go to sequences c to d at offset o"), and every task
looks up its own pieces there, so no piece list is ever gathered in one place.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidemark.llm.common import free_names, in_slices, new_run_dir, release_memory, store

CAPACITY = 4096
END_OF_DOCUMENT = 1
# Memory a worker may use to remember the ids of chunks it has met, in bytes, and chunks it tokenizes at a time.
REMEMBERED_BYTES, CHUNKS_AT_ONCE = 160_000_000, 1_000


class _ChunkIds:
    """Encodes texts chunk by chunk, so that each distinct chunk between spaces is tokenized once.

    Fits vocabularies that ignore letter case and end every token at white
    space: a text's ids are then those of its chunks one after another. Ids
    are packed as little-endian uint32. Forgets everything when full.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Which ids close a word, if the vocabulary marks them.
        mark, vocabulary = json.loads(spec)["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        self.forget()

    def forget(self) -> None:
        self.ids: dict[bytes, bytes] = {}
        self.size = 0

    def learn(self, chunks: list[bytes]) -> None:
        """Words of letters alone are tokenized as one text, which is much faster, and told apart by their closing ids."""
        texts = [c.decode() for c in chunks]
        words, others = [t for t in texts if t.isalpha()], [t for t in texts if not t.isalpha()]
        for at in range(0, len(words), CHUNKS_AT_ONCE):
            some = words[at:at + CHUNKS_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist()
            if len(ends) == len(some):
                packed = ids.tobytes()
                self.ids.update((w.encode(), packed[a:b]) for w, a, b in zip(some, [0, *ends[:-1]], ends, strict=True))
            else:  # letters that the vocabulary takes for something else
                others += some
        for at in range(0, len(others), CHUNKS_AT_ONCE):
            some = others[at:at + CHUNKS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.ids.update((t.encode(), np.array(e.ids, "<u4").tobytes()) for t, e in zip(some, found, strict=True))
        self.size += sum(160 + 3 * len(c) for c in chunks)

    def plain(self, texts: pa.Array) -> pa.Array:
        """Texts in lower case without line ends, unless that could turn ordinary text into a special token."""
        lower = pc.ascii_lower(texts)
        special = reduce(pc.or_, [pc.match_substring(lower, t, ignore_case=True) for t in self.special], pa.scalar(False))
        return pc.replace_substring(pc.if_else(special, texts, lower), "\n", " ")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; NULL counts as empty."""
        if self.size > REMEMBERED_BYTES:
            self.forget()
        split = pc.split_pattern(self.plain(pc.fill_null(texts, "")), " ")
        coded = split.flatten().cast(pa.binary()).dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = {c for c in chunks if c not in self.ids}
        # A full stop or comma after a letter is a token of its own.
        stems = {c[:-1] if c[-1:] in (b".", b",") and c[-2:-1].isalpha() else c for c in new}
        self.learn(list(({b".", b","} | stems) - self.ids.keys()))
        for chunk in new - stems:
            self.ids[chunk] = self.ids[chunk[:-1]] + self.ids[chunk[-1:]]
        self.size += 160 * len(new - stems)
        # Ids of the distinct chunks one after another, from which every chunk's ids are copied.
        own = [self.ids[c] for c in chunks]
        lengths = np.fromiter(map(len, own), "i8", len(own)) // 4
        starts, which = np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(lengths[which])))
        place = np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], lengths[which])
        ids = np.frombuffer(b"".join(own), "<u4")[place].tobytes()
        bounds = 4 * ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@lru_cache(maxsize=1)
def _chunk_ids(spec: str) -> _ChunkIds:
    return _ChunkIds(spec)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every whole text, each document closed by ``end_id``, cut only where longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before this piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). A NULL text counts as empty, which gives one piece holding just
    the end id; a repeated row gives its pieces again; other columns are not
    carried. ``tokenizer_file`` must be a vocabulary that ignores letter
    case and never joins text across white space, by default ``word_bpe_49k.json`` under TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _chunk_ids(spec.value)
        for batch in in_slices(batches):
            doc, piece, ids = [], [], []
            for i, packed in enumerate(known.encode(batch.column(1))):
                packed += end
                for k, at in enumerate(range(0, len(packed), step)):
                    doc.append(i)
                    piece.append(k)
                    ids.append(packed[at:at + step])
            pieces = np.array(piece, "i4")
            yield pa.record_batch([
                batch.column(0).take(pa.array(doc, pa.int64())), pa.array(pieces), pa.array(pieces.astype("i8") * capacity),
                pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])
        known.forget()  # the worker lives on, and what runs there next needs the memory
        release_memory()

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary")


class Segment(NamedTuple):
    """Pieces ``first`` .. ``first + bins * each - 1`` of one length fill ``bins`` sequences, ``each`` per sequence."""

    length: int
    first: int
    bins: int
    each: int
    sequence: int
    offset: int


class _Stock:
    """What is left to place: how many pieces of each length, and the segments placed so far."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.sizes = sorted(self.left)
        self.used: Counter[int] = Counter()
        self.segments: list[Segment] = []
        self.sequences = 0

    def take(self, length: int, bins: int, each: int, sequence: int, offset: int) -> None:
        self.segments.append(Segment(length, self.used[length], bins, each, sequence, offset))
        self.used[length] += bins * each
        self.left[length] -= bins * each
        if not self.left[length]:
            self.sizes.pop(bisect_left(self.sizes, length))

    def fix(self, chosen: tuple[int, ...]) -> None:
        """Fill as many sequences with this set of lengths as the stock allows."""
        need = Counter(chosen)
        bins = min(self.left[n] // k for n, k in need.items())
        offset = 0
        for n, k in need.items():
            self.take(n, bins, k, self.sequences, offset)
            offset += n * k
        self.sequences += bins

    def largest(self, room: int, without: tuple[int, ...]) -> int | None:
        """The largest length of at most ``room`` that is left when ``without`` is taken away."""
        for i in range(bisect_right(self.sizes, room) - 1, -1, -1):
            if self.left[self.sizes[i]] > without.count(self.sizes[i]):
                return self.sizes[i]
        return None

    def smallest(self, n: int, without: tuple[int, ...]) -> list[int]:
        """The ``n`` smallest lengths left (fewer if there are fewer) when ``without`` is taken away."""
        out: list[int] = []
        for size in self.sizes:
            out += [size] * min(n - len(out), self.left[size] - without.count(size))
            if len(out) >= n:
                break
        return out

    def dominating(self, size: int) -> tuple[int, ...] | None:
        """A set with ``size`` that some best packing is sure to contain, or None if this can't be told.

        It dominates when whatever else could share the sequence fits, piece
        by piece, into the places of the chosen partners.
        """
        room = self.capacity - size
        partner = self.largest(room, (size,))
        if partner is None:
            return (size,)
        low = self.smallest(3, (size,))
        if partner == room or len(low) < 2 or low[0] + low[1] > room:
            return size, partner
        if len(low) == 3 and sum(low) <= room:
            return None
        second = self.largest(room - partner, (size, partner))
        return (size, partner, second) if second and second >= self.largest_lesser(room, size) else None

    def largest_lesser(self, room: int, size: int) -> int:
        """The largest that the smaller one of two partners can be."""
        for i in range(bisect_right(self.sizes, room // 2) - 1, -1, -1):
            lesser, free = self.sizes[i], self.left[self.sizes[i]] - (self.sizes[i] == size)
            if free >= 2:
                return lesser
            above = next((x for x in self.sizes[i + 1:] if self.left[x] > (x == size)), None)
            if free and above is not None and above + lesser <= room:
                return lesser
        return 0


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Segment]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``; see the module's text."""
    stock = _Stock(counts, capacity)
    fixed = True
    while fixed:
        fixed = False
        for size in reversed(stock.sizes[:]):
            while stock.left[size] and (chosen := stock.dominating(size)):
                stock.fix(chosen)
                fixed = True
    # Best fit for the rest, largest first: sequences in progress by the room they still have.
    open_by_room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def leave(room: int, sequence: int, bins: int) -> None:
        if room and bins:
            if room not in open_by_room:
                insort(rooms, room)
            open_by_room.setdefault(room, []).append((sequence, bins))

    for size in reversed(stock.sizes[:]):
        while stock.left[size]:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                sequence, free = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, sequence, free = capacity, stock.sequences, stock.left[size]
            each = min(room // size, stock.left[size])
            bins = min(free, stock.left[size] // each)
            stock.take(size, bins, each, sequence, capacity - room)
            if sequence == stock.sequences:
                stock.sequences += bins
            else:
                leave(room, sequence + bins, free - bins)
            leave(room - each * size, sequence, bins)
    return stock.segments


def pack(pieces: DataFrame, capacity: int = CAPACITY, run_dir: str | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity``.

    Needs a column ``length`` of 1 to ``capacity``; all other columns are kept,
    repeated rows are placed one by one, and an empty table stays empty.
    Pieces of a sequence follow each other without gaps from offset 0. Raises
    ValueError for a length outside the range (NULL included).
    """
    spark = pieces.sparkSession
    run_dir = run_dir or new_run_dir(spark, "packing")
    part, nth, before = free_names(pieces, "part", "nth", "before")
    names = pieces.columns
    at = names.index("length")
    numbered_as = StructType([*pieces.schema.fields, StructField(part, IntegerType()), StructField(nth, LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, "i8")
        for batch in batches:
            lengths = batch.column(at).to_numpy(zero_copy_only=False)
            if len(lengths) and not (lengths.min() >= 1 and lengths.max() <= capacity):
                raise ValueError(f"piece lengths must lie within 1 and {capacity}")
            lengths = lengths.astype("i8")
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            place = np.empty(len(lengths), "i8")
            place[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
            place += seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(lengths), task, "i4")), pa.array(place)],
                                  numbered_as.names)
        release_memory()

    # Stored, so that a piece's number can't change when a lost task runs again.
    numbered = store(pieces.mapInArrow(number, numbered_as), run_dir, "pieces")
    counts = numbered.groupBy(part, "length").count()
    totals = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    segments = np.array(sorted(plan_sequences(totals, capacity)), "i8").reshape(-1, 6)
    plan = spark.sparkContext.broadcast(segments)
    earlier = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(part, "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    ready = numbered.join(starts, [part, "length"]).select(*names, (F.col(nth) + F.col(before)).alias(nth))
    kept = [c for c in names if c.lower() not in ("sequence_id", "offset")]
    placed_as = StructType([*[pieces.schema[c] for c in kept], StructField("sequence_id", LongType()),
                            StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, each, sequence, offset = plan.value.T
        keys = (length << 48) + first
        for batch in batches:
            own, number_ = (batch.column(i).to_numpy().astype("i8") for i in (at, batch.num_columns - 1))
            s = np.searchsorted(keys, (own << 48) + number_, "right") - 1
            k = number_ - first[s]
            yield pa.record_batch([*[batch.column(names.index(c)) for c in kept],
                                   pa.array(sequence[s] + k // each[s]), pa.array(offset[s] + k % each[s] * own)],
                                  placed_as.names)
        release_memory()

    return ready.mapInArrow(place, placed_as)
