"""Word shingles of whole texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words a worker remembers the hash of before it starts over.
REMEMBERED_WORDS = 150_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], "u8")


class WordHashes(dict):
    """Packed 64-bit hash of each word met so far."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        digest = self[word] = xxhash.xxh3_64_digest(word)
        return digest

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text`` (A-Z in lower case, parted by ASCII white space)."""
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").encode().lower().split())), "u8")


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    return x ^ (x >> np.uint64(32))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words make one run, none makes an empty set."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, "u8")
    for i in range(size):
        total = total * _ODD[1] + words[i:i + n]
    return np.unique(mixed(total))


def minhashes(tokens: np.ndarray, count: int) -> np.ndarray:
    """``count`` minimum hashes of a non-empty set."""
    salts = mixed(np.arange(1, count + 1, dtype="u8") * _ODD[2])
    low = np.full(count, np.iinfo("u8").max, "u8")
    for at in range(0, len(tokens), 4096):
        part = (tokens[at:at + 4096] ^ salts[:, None]) * _ODD[3]
        low = np.minimum(low, (part ^ (part >> np.uint64(29))).min(axis=1))
    return low
