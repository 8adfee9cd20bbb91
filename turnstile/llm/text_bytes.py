"""Word segmentation and hashing over the raw UTF-8 bytes of Arrow string columns.

The functions work on whole blocks of texts at once, so a task spends a few
vectorised passes per megabyte instead of Python time per word. Blocks are cut
by bytes, never by rows, which keeps memory level when texts differ in length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Block(NamedTuple):
    """Consecutive rows of a column: `data` holds their bytes, row i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Words of a block in order; `rows[i]:rows[i + 1]` are the words of row i."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column with nulls as empty texts and 64-bit offsets."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column into runs of rows of about `most_bytes`; a longer text is a block of its own."""
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(block: Block, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes for which the 256-entry table `inside` is true; no run spans two rows."""
    size = len(block.data)
    flags = np.zeros(size + 2, bool)
    flags[1:-1] = inside[block.data]
    fresh = np.zeros(size + 1, bool)
    fresh[block.offsets] = True
    starts = np.flatnonzero(flags[1:] & (~flags[:-1] | fresh))
    ends = np.flatnonzero(flags[:-1] & (~flags[1:] | fresh))
    return Spans(starts, ends, np.searchsorted(starts, block.offsets))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    forward, backward = np.ones(size + 1, np.uint64), np.ones(size + 1, np.uint64)
    forward[1:] = _MULTIPLIER
    backward[1:] = pow(_MULTIPLIER, -1, _MASK + 1)
    return np.multiply.accumulate(forward), np.multiply.accumulate(backward)


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every input bit affects every output bit."""
    x = x * np.uint64(_MULTIPLIER)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_sums(data: np.ndarray, letters: np.ndarray | None = None) -> np.ndarray:
    """What `hashes_between` needs of the bytes, after mapping them by the 256-entry table `letters`."""
    values = _byte_values() if letters is None else _byte_values()[letters]
    forward, _ = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * forward[: len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each span's bytes, after mapping them by the 256-entry table `letters`."""
    return hashes_between(byte_sums(data, letters), starts, ends)


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same hashes from sums made once for all spans of a block."""
    _, backward = _powers(1 << max(16, (len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64))


def lower_ascii() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps all else, bytes of multi-byte characters too."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def word_bytes() -> np.ndarray:
    """Byte table of word characters: digits, letters, and all bytes of non-ASCII characters."""
    inside = np.zeros(256, bool)
    for first, last in ("09", "AZ", "az"):
        inside[ord(first) : ord(last) + 1] = True
    inside[0x80:] = True
    return inside
