"""Trie of the openings that conversations share, built from sorted neighbours.

Conversations are sorted by their sequence of turns, so those that share an
opening stand together, and neighbours tell how much they share. Union-find
takes these neighbour links longest first: each merge of two groups makes the
node where they part, and the turns between two merges are a chain of nodes.

Every task does this for its own stretch of the order, a block at a time.
Nodes inside a stretch are final. Only those on the path of its first or last
conversation can go on next door. They get a name made of their turns, by
which Spark adds up their parts; at each seam, what both sides counted is
taken off again. So no task needs to know a popular opening as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import new_run_dir, store

# Turns that a task links at a time; bytes by which a path names each turn.
BLOCK_TURNS, NAME = 100_000, 16
# What the tasks write: final nodes, parts of nodes that may go on next door, and the paths at the ends of each task.
FINAL, PART, EDGE = range(3)
_PIECES = pa.schema([("kind", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                     ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                     ("name", pa.binary()), ("parent", pa.binary()), ("ends", pa.binary()), ("words", pa.list_(pa.int64()))])
_PIECES_SQL = ("kind int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, name binary, parent binary, ends binary, words array<long>")


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order (a digest ``name`` of role and text, and the ``words`` of the text).

    ``rows`` need ``conv_id``, ``turn``, ``role`` and ``text``. A NULL turn
    comes first, equal ones are ordered by their content; NULL roles and texts
    are empty; rows without a conversation go.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("name"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    own = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return own.select("conv_id", F.transform("turns", lambda t: F.struct(t["name"].alias("name"), t["words"].alias("words"))).alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // NAME
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * NAME:middle * NAME] == b[low * NAME:middle * NAME]:
            low = middle
        else:
            high = middle - 1
    return low


def _names(path: bytes) -> list[bytes]:
    """Names of the nodes along a path, from the root."""
    turns = (path[i:i + NAME] for i in range(0, len(path), NAME))
    return list(accumulate(turns, lambda name, turn: hashlib.md5(name + turn).digest(), initial=b""))


class Forest:
    """The nodes of distinct, sorted paths, linked by union-find in order of falling shared length."""

    def __init__(self, paths: list[bytes], ids: list[int], counts: list[int], words: list[list[int]]):
        self.paths, self.words = paths, words
        self.depth = [len(p) // NAME for p in paths]
        self.low, self.convs = list(ids), list(counts)
        self.children, self.leaves = [0] * len(paths), [1] * len(paths)
        self.saved = [(n - 1) * w[-1] if w else 0 for n, w in zip(counts, words, strict=True)]
        self.first, self.last, self.end = (list(range(len(paths))) for _ in range(3))
        self.up, self.same = [-1] * len(paths), [-1] * len(paths)
        group, top = list(range(len(paths))), list(range(len(paths)))

        def find(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        shared = [shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            a, b = find(i), find(i + 1)
            top[a] = self.merged(self.raised(top[a], shared[i]), self.raised(top[b], shared[i]))
            group[b] = a
        self.raised(top[find(0)], 0)

    def raised(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``, after adding the chain of nodes up to it."""
        while self.depth[node] > depth:
            above = self.depth[node] - 1
            self.up[node] = len(self.depth)
            self.depth.append(above)
            for values in (self.low, self.convs, self.leaves, self.first, self.last):
                values.append(values[node])
            own = self.words[self.first[node]][above - 1] if above else 0
            self.saved.append(self.saved[node] + (self.convs[node] - 1) * own)
            self.children.append(1)
            self.end.append(-1)
            self.same.append(-1)
            self.up.append(-1)
            node = self.up[node]
        return node

    def merged(self, a: int, b: int) -> int:
        """One node for ``a`` and its right neighbour ``b``, which stand for the same turns."""
        self.leaves[a] = max(1, self.leaves[a] * (self.children[a] > 0) + self.leaves[b] * (self.children[b] > 0))
        self.children[a] += self.children[b]
        own = self.words[self.first[a]][self.depth[a] - 1] if self.depth[a] else 0
        self.saved[a] += self.saved[b] + own
        self.low[a], self.convs[a] = min(self.low[a], self.low[b]), self.convs[a] + self.convs[b]
        self.last[a], self.end[a] = self.last[b], max(self.end[a], self.end[b])
        self.same[b] = a
        return a

    def pieces(self) -> pa.RecordBatch:
        """All nodes; those on the first or last path as parts with a name."""
        same, up = np.array(self.same), np.array(self.up)
        stands = np.where(same < 0, np.arange(len(same)), same)
        while (same[stands] >= 0).any():
            stands = stands[stands]
        live = np.flatnonzero(same < 0)
        parent = np.where(up[live] < 0, -1, stands[up[live]])
        first, depth, low = np.array(self.first), np.array(self.depth), np.array(self.low, "i8")
        edge = (first == 0) | (np.array(self.last) == len(self.paths) - 1)
        names = [_names(self.paths[0]), _names(self.paths[-1])]
        name = [names[int(first[i] > 0)][depth[i]] if i >= 0 and edge[i] else None for i in np.concatenate((live, parent))]
        inner = (parent >= 0) & ~edge[parent]
        digests = [hashlib.md5(self.paths[self.end[i]]).digest() if self.end[i] >= 0 else None for i in live]
        number = lambda values: pa.array(np.array(values, "i8")[live])
        return pa.record_batch([
            pa.array(np.where(edge[live], PART, FINAL).astype("i4")), pa.array(low[live]), pa.array(depth[live].astype("i8")),
            pa.array(low[parent], mask=~inner), number(self.convs), number(self.children), number(self.leaves), number(self.saved),
            pa.array(name[:len(live)], pa.binary()), pa.array(name[len(live):], pa.binary()), pa.array(digests, pa.binary()),
            pa.nulls(len(live), pa.list_(pa.int64()))], schema=_PIECES)


def seam(left: bytes, right: bytes, words: list[int]) -> pa.RecordBatch:
    """What neighbouring blocks counted twice along the turns that ``left`` and ``right`` share, as parts of nodes."""
    shared = shared_turns(left, right)
    names = _names(right[:shared * NAME])
    repeated = list(accumulate(reversed(words[:shared]), initial=0))[::-1]
    ended = -int(len(left) == shared * NAME)
    rows = [{"kind": PART, "depth": d, "n_convs": 0, "n_children": -int(d < shared), "n_leaves": ended,
             "saved_tokens": repeated[max(d - 1, 0)], "name": names[d], "parent": names[d - 1] if d else None}
            for d in range(shared + 1)]
    return pa.RecordBatch.from_pylist(rows, schema=_PIECES)


def _linked(block_turns: int):
    """Nodes of a task's sorted paths, block by block, then its first and last path."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ends, block, turns = TaskContext.get().partitionId(), [], [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            if ends:
                yield seam(ends[-1][0], block[0][0], block[0][3])
            yield Forest(*map(list, zip(*block, strict=True))).pieces()
            ends[1:] = [(block[-1][0], block[-1][3])]
            if len(ends) == 1:
                ends.insert(0, (block[0][0], block[0][3]))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                block.append(row)
                turns += 1 + len(row[3])
                if turns >= block_turns:
                    yield from finished()
                    block, turns = [], 0
        if block:
            yield from finished()
        yield pa.RecordBatch.from_pylist([{"kind": EDGE, "depth": task, "n_leaves": n, "name": path, "words": words}
                                          for n, (path, words) in enumerate(ends)], schema=_PIECES)

    return linked


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield seam(left, right, words)


def build_trie(conversations: DataFrame, run_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``conversations`` need ``conv_id`` (whole numbers, each once) and
    ``turns`` as :func:`conversation_turns` gives them; without turns, a
    conversation ends at the root. Each distinct sequence of first turns is a
    node, from the root without any; conversations that begin with it are its
    members, and a subtree includes its top. An empty table gives no node.

    Nodes: ``conv_id`` (smallest member) and ``depth``, which identify it;
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (words of last turns in the subtree that needn't be
    processed again: each node's times its members but one) and ``ends``
    (NULL if no conversation ends there). The second table has ``conv_id`` and
    that ``ends``. One conversation's digests, 16 bytes a turn, form a row.
    """
    run_dir = run_dir or new_run_dir(conversations.sparkSession, "prefix_trie")
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["name"]), ""))
    whole = store(conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["words"]).alias("words")),
                  run_dir, "paths")
    # Equal conversations become one path before any order is made.
    paths = whole.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.min("words").alias("words"))
    pieces = store(paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _linked(BLOCK_TURNS), _PIECES_SQL), run_dir, "pieces")
    # One row per task: its first path beside the last one of the task before.
    ends = pieces.where(f"kind = {EDGE}").groupBy("depth").agg(F.min_by("name", "n_leaves").alias("right"), F.min_by(
        "words", "n_leaves").alias("words"), F.max_by("name", "n_leaves").alias("last"))
    beside = ends.select(F.lag("last").over(Window.orderBy("depth")).alias("left"), "right", "words").where("left is not null")
    parts = pieces.where(f"kind = {PART}").union(beside.mapInArrow(_seams, _PIECES_SQL))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    open_nodes = store(parts.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums, F.max(
        "parent").alias("parent"), F.max("ends").alias("ends")), run_dir, "open_nodes")
    values = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    final = pieces.where(f"kind = {FINAL}")
    below = final.where("parent is not null").drop("parent_conv_id").unionByName(open_nodes, allowMissingColumns=True)
    parents = open_nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = final.where("parent is null").select(*values).union(below.join(parents, "parent", "left").select(*values))
    return nodes, whole.select("conv_id", F.unhex(F.md5("path")).alias("ends"))


def listed_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (``digest``) of each node's ending conversations: their ids in ascending order, joined by commas.

    A digest reads its ids one after another, however many there are; they pass through and are not held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, rows in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), key=lambda r: r[0]):
                ids = ",".join(str(r[1]) for r in rows)
                if key == node:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield rows_of(done)
        if state:
            yield rows_of([(node, state.hexdigest())])

    def rows_of(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                               ["ends", "digest"])

    return ends.select("ends", "conv_id").repartition("ends").sortWithinPartitions("ends", "conv_id").mapInArrow(
        digest, "ends binary, digest string")
