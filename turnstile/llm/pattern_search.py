"""Wu-Manber search for many patterns at once, over the bytes of many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TABLE_BITS = 18
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 9)], np.uint64)

#: Text positions that one search window passes over; the windows of a text move side by side.
_STRETCH = 256


def _block_hashes(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    found = np.zeros(len(at), np.uint64)
    for k in range(size):
        found += (data[at + k].astype(np.uint64) + np.uint64(1)) * _FACTORS[k]
    return found * _FACTORS[0]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


class _Band(NamedTuple):
    """Patterns of similar length: how far a window can move on, and which patterns share a suffix block."""

    window: int
    block: int
    shifts: np.ndarray
    suffixes: np.ndarray
    patterns: np.ndarray


class PatternIndex:
    """Finds all occurrences of patterns[i] = data[starts[i]:ends[i]], each at least two bytes long.

    Patterns are held in bands of lengths that differ by less than a factor of
    two, so that one short pattern doesn't make all windows short.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        self.bands = []
        scale = np.minimum(np.log2(np.maximum(ends - starts, 2)).astype(np.int64), 5)
        for each in np.unique(scale):
            self.bands.append(self._band(np.flatnonzero(scale == each)))

    def _band(self, patterns: np.ndarray) -> _Band:
        starts = self.starts[patterns]
        window = int((self.ends[patterns] - starts).min())
        block = min(8, window // 2 + 1)
        shifts = np.full(1 << _TABLE_BITS, window - block + 1, np.int64)
        for at in range(window - block + 1):
            hashes = _block_hashes(self.data, starts + at, block)
            shifts[_slots(hashes)] = window - block - at
        order = np.argsort(hashes, kind="stable")
        return _Band(window, block, shifts, hashes[order], patterns[order])

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all occurrences, and the pattern that occurs at each."""
        positions, patterns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for band in self.bands:
            at, pattern = self._candidates(band, text)
            same = self._equal(text, at, pattern)
            positions.append(at[same])
            patterns.append(pattern[same])
        return np.concatenate(positions), np.concatenate(patterns)

    def _candidates(self, band: _Band, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = len(text) - band.window + 1
        at = np.arange(0, max(last, 0), _STRETCH)
        until = np.minimum(at + _STRETCH, last)
        stopped, suffixes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while len(at):
            hashes = _block_hashes(text, at + band.window - band.block, band.block)
            shift = band.shifts[_slots(hashes)]
            stops = shift == 0
            if stops.any():
                stopped.append(at[stops])
                suffixes.append(hashes[stops])
            at = at + np.maximum(shift, 1)
            inside = at < until
            at, until = at[inside], until[inside]
        at, suffix = np.concatenate(stopped), np.concatenate(suffixes)
        first = np.searchsorted(band.suffixes, suffix, "left")
        number = np.searchsorted(band.suffixes, suffix, "right") - first
        member = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        return np.repeat(at, number), band.patterns[np.repeat(first, number) + member]

    def _equal(self, text: np.ndarray, at: np.ndarray, pattern: np.ndarray) -> np.ndarray:
        """Compare candidates byte for byte."""
        whole, own = text.tobytes(), self.data.tobytes()
        spans = zip(at.tolist(), self.starts[pattern].tolist(), self.ends[pattern].tolist())
        return np.fromiter((whole[a : a + end - start] == own[start:end] for a, start, end in spans), bool, len(at))
