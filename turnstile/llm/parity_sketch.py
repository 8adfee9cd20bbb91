"""Shingle sets of texts, and sketches by which similar sets can be found with an equality join.

A set's tokens are dealt to chunks by their hash, and each chunk is reduced to
the exclusive or of its tokens, its signature. Two sets that differ in at most d
tokens agree in all but d of m chunks. So whatever order all signatures are put
in, the first one that two such sets share is among the first d + 1 of either.
Ordering them by how many documents have them leaves out the common ones, which
stem from passages that many otherwise different documents hold.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from turnstile.llm.text_bytes import Block, lower_ascii, mix, span_hashes, words

_LETTERS = lower_ascii()
_INSIDE = np.ones(256, bool)
_INSIDE[[0x20, *range(0x09, 0x0E)]] = False

#: Sets are compared within size bands; each band's upper end is this many times its lower end.
_BAND_GROWTH = 1.5


class Band(NamedTuple):
    """Sizes below `high`: sets that link differ in at most `differ` tokens."""

    high: int
    differ: int
    chunks: int


@lru_cache(8)
def size_bands(percent: int) -> list[Band]:
    """Bands for links at a Jaccard similarity of `percent` or more."""
    bands, high = [], 2
    while high < 1 << 40:
        differ = (100 - percent) * 2 * (high - 1) // (100 + percent)
        bands.append(Band(high, differ, differ * 5 // 4 + 12))
        high = max(high + 1, int(high * _BAND_GROWTH))
    return bands


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Per row the sorted hashes of its distinct `width`-word shingles; a shorter text is one shingle, one without words none."""
    found = words(block, _INSIDE)
    each = span_hashes(block.data, found.starts, found.ends, _LETTERS)
    rolled = np.zeros(max(len(each) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = mix(rolled + each[k : k + len(rolled)])
    sets = []
    for first, end in zip(found.rows[:-1].tolist(), found.rows[1:].tolist()):
        if end - first >= width:
            sets.append(np.unique(rolled[first : end - width + 1]))
        else:
            whole = np.full(min(end - first, 1), end - first, np.uint64)
            for value in each[first:end]:
                whole = mix(whole + value)
            sets.append(whole)
    return sets


def set_identity(tokens: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    return int(mix(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].astype(np.int64))


def bit_sketch(tokens: np.ndarray, percent: int) -> bytes:
    """One bit flipped per token; the sketches of two sets differ in no more bits than the sets in tokens.

    A sketch of twice the length becomes comparable by adding its halves.
    """
    size = 512
    while size < 32 * (100 - percent) * len(tokens) // 100:
        size *= 2
    flips = np.bincount((mix(tokens) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def bit_distance(a: bytes, b: bytes) -> int:
    x, y = (np.frombuffer(s, np.uint8) for s in (a, b))
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def chunk_signatures(tokens: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """For each size band where the set may have partners: its signatures, and how many of them it can do without.

    Signatures of neighbouring bands differ in their lowest bit. Empty chunks
    have none. They matter only if nearly all tokens fall into one chunk, which
    befalls fewer than one in a million of the shortest sets.
    """
    bands, found = size_bands(percent), []
    if not len(tokens):
        return found
    own = next(i for i, band in enumerate(bands) if len(tokens) < band.high)
    values = mix(tokens ^ np.uint64(0x5851F42D4C957F2D))
    for at in (own, own + 1):
        band = bands[at]
        if not band.differ or at > own and 100 * len(tokens) < percent * bands[own].high:
            continue
        chunk = ((tokens >> np.uint64(32)) * np.uint64(band.chunks)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], chunk[1:] != chunk[:-1]]))
        signatures = mix(np.bitwise_xor.reduceat(values, first) ^ mix(np.uint64(at << 40) + chunk[first]))
        found.append((signatures & ~np.uint64(1) | np.uint64(at & 1), max(len(first) - band.differ - 1, 0)))
    return found


def long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))
