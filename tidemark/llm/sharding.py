"""Spreads rows over shards with a lookup table that stays almost the same when shards come or go.

Each shard has its own order of preference over the slots of a prime-sized
table; the shards take turns claiming their best free slot until the table is
full (as in the Maglev load balancer). A row's key hashes to a slot, so
placing it takes one lookup in a small table that every executor holds.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime, well above a hundred slots per shard for the usual few hundred shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot the number of its shard. ``slots`` must be a prime; shard names must differ."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    place = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    table, left = np.full(slots, -1, "i4"), slots
    while left:
        for i in range(len(shards)):
            while table[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            table[place[i]] = i
            left -= 1
            if not left:
                break
    return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, from a hash of the column ``key``.

    Equal keys share a shard; rows with a NULL key are spread by their text
    columns instead, so that they don't pile up in one. All columns are kept,
    but for former ones of these two names. The rows are not shuffled: the
    table has ``slots`` small rows whatever the data.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    texts = [F.col(f"`{f.name}`") for f in rows.schema if f.dataType.simpleString() == "string" and f.name in names]
    slot = F.pmod(F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*texts or [F.lit(0)])), F.lit(slots))
    table = spark.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots).tolist())], "slot long, shard string")
    return rows.select(*names, slot.alias("slot")).join(F.broadcast(table), "slot").select(*names, "slot", "shard")
