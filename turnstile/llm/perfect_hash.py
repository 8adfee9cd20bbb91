"""Minimal perfect hashing: distinct keys get the numbers from 0 up without a gap, at about three bits a key.

Keys are hashed into a bit table twice their number. Those alone at their place set
its bit; the others go on to a further table. A key's number is the count of set bits
before its own. Large sets are dealt to shards, each with tables of its own, which are
looked up together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from turnstile.llm.text_bytes import mix


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level + 1 << 40)) >> np.uint64(1)).astype(np.int64) % sizes


def build_tables(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of all tables in 64-bit words, each table's length in words, and the keys by number. Keys are distinct."""
    tables, numbered = [np.zeros(0, bool)], [keys[:0]]
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        places = _places(keys, len(tables) - 1, size)
        alone = np.bincount(places, minlength=size)[places] == 1
        bits = np.zeros(size, bool)
        bits[places[alone]] = True
        tables.append(bits)
        numbered.append(keys[alone][np.argsort(places[alone])])
        keys = keys[~alone]
    words = np.packbits(np.concatenate(tables), bitorder="little").view(np.uint64)
    return words, np.array([len(t) // 64 for t in tables[1:]], np.int64), np.concatenate(numbered)


class ShardedHash(NamedTuple):
    """Tables of many shards together. Row s of `starts` and `sizes` has the first word and the words of the shard's tables."""

    words: np.ndarray
    ranks: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @classmethod
    def join(cls, shards: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], most: int) -> ShardedHash:
        """Shards by number (below `most`), numbered one after another in the order given."""
        levels = max([len(sizes) for _, sizes, _ in shards.values()], default=0)
        starts, all_sizes = np.zeros((most, levels), np.int64), np.zeros((most, levels), np.int64)
        at = 0
        for shard, (words, sizes, _) in shards.items():
            starts[shard, : len(sizes)] = at + np.cumsum(sizes) - sizes
            all_sizes[shard, : len(sizes)] = sizes
            at += len(words)
        words = np.concatenate([np.zeros(0, np.uint64), *[w for w, _, _ in shards.values()]])
        ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        return cls(words, ranks, starts, all_sizes, np.concatenate([np.zeros(0, np.int64), *[k for _, _, k in shards.values()]]))

    def find(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not in the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level in range(self.starts.shape[1]):
            left = left[self.sizes[shards[left], level] > 0]
            own = shards[left]
            places = _places(keys[left], level, self.sizes[own, level] * 64)
            word, bit = self.starts[own, level] + places // 64, (places % 64).astype(np.uint64)
            here = self.words[word] >> bit & np.uint64(1) == 1
            before = self.words[word[here]] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            found[left[here]] = self.ranks[word[here]] + np.bitwise_count(before)
            left = left[~here]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
