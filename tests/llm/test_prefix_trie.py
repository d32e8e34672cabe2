"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tidemark.llm import prefix_trie, queries

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turns_of(rows):
    """Turns of each conversation in order; equal turns must not differ in content."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}


def expected(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def built(conversations_df):
    nodes, ends = prefix_trie.build_trie(conversations_df)
    digests = {bytes(r.ends): r.digest for r in prefix_trie.listed_digests(ends).collect()}
    none = hashlib.sha256(b"").hexdigest()
    return sorted((tuple(r[c] for c in COLUMNS[:-1]) + (digests[bytes(r.ends)] if r.ends else none,) for r in nodes.collect()), key=str)


def made_up_rows():
    """Invented chats: popular openings, copies, one that goes on where another ends, NULLs, empty and long texts."""
    pick, rows = random.Random(4), []
    for conv in range(300):
        texts = [pick.choice("abc") * (1 + d) + " x" * pick.randrange(2) for d in range(pick.randrange(1, 7))]
        rows += [(conv, d, "user" if d % 2 else "assistant", t) for d, t in enumerate(texts)]
    rows += [(c, d, None, f"same {d}") for c in range(400, 520) for d in range(3)]
    rows += [(600, d, "u", "long " * 5000 if d == 2 else None) for d in range(900)]
    rows += [(601, d, "u", "long " * 5000 if d == 2 else None) for d in range(899)]
    return rows + [(700, None, "u", "first"), (700, 0, "u", "second"), (700, 0, "u", "second"), (None, 0, "u", "lost")]


@pytest.mark.parametrize("block_turns", [40, 100_000])
def test_equals_a_trie_built_turn_by_turn(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, ends string, depth int")
    # More tasks than shuffles use by default, so that openings go on across them.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert built(prefix_trie.conversation_turns(docs)) == expected(turns_of(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_without_turns_everything_ends_at_the_root(spark):
    schema = "conv_id long, turns array<struct<name: string, words: long>>"
    assert built(spark.createDataFrame([(5, []), (3, []), (10, [])], schema)) == expected({5: [], 3: [], 10: []})
    assert built(spark.createDataFrame([], schema)) == []


def test_trie_of_the_stored_conversations(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.01')}/conversations.parquet").select(
        "conv_id", "turn", "role", "text").collect()]
    own = turns_of(rows)
    rebuilt = {}
    for conv, turns in own.items():
        taken = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = own.get(conv - conv % 20, [])[:taken] + turns[taken:]
    got = queries.conversation_trie(spark, data_dir("sf0.01"))
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [(c, "bigint") for c in COLUMNS[:-1]] + [(COLUMNS[-1], "string")]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rebuilt)
