"""Finds similar sets with a signature tree: bitmaps and size ranges rule out whole groups of pairs at once."""

from __future__ import annotations

import numpy as np

BITS, FANOUT = 2048, 16


def _signature(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, bool)
    bits[(tokens % BITS).astype("i8")] = True
    return np.packbits(bits).view("u8")


class SignatureTree:
    """Sets ordered by size in a tree whose nodes know what their sets can have in common with others.

    A node holds the OR of its sets' token bitmaps, their size range, and the
    largest excess (tokens that share a bit with another token of their set).
    Two sets below nodes A and B share at most as many tokens as A and B share
    bits, plus the smaller excess, which bounds their similarity from above.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, group: np.ndarray | None = None):
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in self.order]
        self.percent = percent
        self.group = np.arange(len(sets)) if group is None else group[self.order]
        bitmaps = np.array([_signature(s) for s in self.sets], "u8").reshape(len(sets), -1)
        sizes = np.array([len(s) for s in self.sets], "i8")
        excess = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype="i8")
        # Level 0 holds the sets themselves, each further level a node for every FANOUT below.
        self.levels = [(bitmaps, sizes, sizes, excess)]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, over = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at, axis=0), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(over, at)))

    def possible(self, level: int, a: int, others: np.ndarray) -> np.ndarray:
        """Which of the nodes ``others`` may hold a set similar to one below node ``a`` of the same level."""
        maps, low, high, over = self.levels[level]
        shared = np.bitwise_count(maps[a] & maps[others]).sum(axis=1, dtype="i8") + np.minimum(over[a], over[others])
        shared = np.minimum(shared, np.minimum(high[a], high[others]))
        # Shared tokens s of sets with x and y tokens make 100 s >= percent (x + y - s).
        return (100 + self.percent) * shared >= self.percent * np.maximum(low[a] + low[others], 0)

    def joined(self, level: int, a: int, b: int) -> bool:
        """Whether all sets below both nodes are connected already."""
        width = FANOUT ** level
        own, other = self.group[a * width:(a + 1) * width], self.group[b * width:(b + 1) * width]
        return bool((own == own[0]).all() and (other == own[0]).all())

    def similar(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        if 100 * len(x) < self.percent * len(y):
            return False
        where = np.searchsorted(y, x)
        shared = int((y[np.minimum(where, len(y) - 1)] == x).sum())
        return 100 * shared >= self.percent * (len(x) + len(y) - shared)

    def links(self) -> list[tuple[int, int]]:
        """Links that connect whatever similar pairs connect, without a pair inside what is connected already."""
        found = []
        if not self.sets:
            return found
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if self.joined(level, a, b) and (level or a == b):
                continue
            if not level:
                if self.group[a] != self.group[b] and self.similar(min(a, b), max(a, b)):
                    self.group[self.group == self.group[b]] = self.group[a]
                    found.append((self.order[a], self.order[b]))
                continue
            below = len(self.levels[level - 1][1])
            left = range(a * FANOUT, min((a + 1) * FANOUT, below))
            right = np.arange(b * FANOUT, min((b + 1) * FANOUT, below))
            pairs = []
            for x in left:
                others = right[right >= x] if a == b else right
                if len(others) and level == 1:
                    others = others[self.group[others] != self.group[x]]
                if len(others):
                    pairs += [(level - 1, x, int(y)) for y in others[self.possible(level - 1, x, others)]]
            # Pairs of a node with itself come off the stack first: they connect the most.
            stack += sorted(pairs, key=lambda p: p[1] == p[2])
        return found
