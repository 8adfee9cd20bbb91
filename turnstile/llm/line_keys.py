"""Lines of whole blocks of texts, and hashes by which similar lines can be found with an equality join."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from turnstile.llm.text_bytes import Block, byte_sums, hashes_between, mix, words

#: Words from which on a line is long, and words of a long line for each word that may be inserted, deleted or replaced.
LONG_WORDS, WORDS_PER_EDIT = 40, 10

#: Words in a run, and run hashes that similar long lines share at least.
RUN, COMMON_RUNS = 4, 4

_SPACE, _NEWLINE = ord(" "), ord("\n")
_IN_LINE = np.ones(256, bool)
_IN_LINE[_NEWLINE] = False


class Lines(NamedTuple):
    """The lines of a block that aren't empty: their bytes, row and number in it, hash, characters and words; and the block's sums of bytes."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    nth: np.ndarray
    line_id: np.ndarray
    size: np.ndarray
    words: np.ndarray
    sums: np.ndarray


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place."""
    return np.concatenate([[0], np.cumsum(flags)])


def _new_characters(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def lines(block: Block) -> Lines:
    found = words(block, _IN_LINE)
    starts, ends = found.starts, found.ends
    row = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    breaks, characters, spaces = (_before(x) for x in (block.data == _NEWLINE, _new_characters(block.data), block.data == _SPACE))
    nth = breaks[starts] - breaks[block.offsets[row]]
    sums = byte_sums(block.data)
    line_id = hashes_between(sums, starts, ends).view(np.int64)
    return Lines(starts, ends, row, nth, line_id, characters[ends] - characters[starts], spaces[ends] - spaces[starts] + 1, sums)


def _segment(size: np.ndarray, number: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of a segment of lines of `size` characters; the last ones take the remainder."""
    base, longer = size // parts, size % parts
    return base * number + np.maximum(0, longer - (parts - number)), base + (longer > parts - 1 - number)


def segment_keys(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes by which lines at most `edits` characters apart find each other, and where in `data` the substrings behind them lie.

    These are the substrings that can be a segment of a line as long or up to
    `edits` shorter. With k segments before it intact but for k edits and the rest
    of the edits behind it, a segment moves by no more than its number to either
    side, and no more than what is left as seen from the end. The line's own
    segments are among them. The arrays have a row for each line.
    """
    new = _new_characters(data)
    place, before = np.append(np.flatnonzero(new), len(data)), _before(new)
    first, size = before[starts], before[ends] - before[starts]
    froms, tos, kinds = [], [], []
    for fewer in range(edits + 1):
        for number in range(edits + 1):
            start, length = _segment(size - fewer, number, edits + 1)
            left = edits - number
            for move in range(max(-number, fewer - left), min(number, fewer + left) + 1):
                froms.append(place[first + start + move])
                tos.append(place[first + start + move + length])
                kinds.append((size - fewer) * (edits + 1) + number)
    a, b, kind = (np.stack(x, 1) if len(starts) else np.zeros((0, len(x)), np.int64) for x in (froms, tos, kinds))
    hashes = hashes_between(sums, a.ravel(), b.ravel()).reshape(a.shape)
    return mix(hashes ^ mix(kind.astype(np.uint64))), a, b


def word_hashes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of adjacent lines in order, and where each line's begin. Words are what stands between spaces."""
    spaces = np.flatnonzero(data == _SPACE)
    hashes = hashes_between(sums, np.sort(np.append(starts, spaces + 1)), np.sort(np.append(ends, spaces)))
    return hashes, np.append(np.searchsorted(spaces, starts) + np.arange(len(starts)), len(hashes))


def run_keys(data: np.ndarray, found: Lines, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the lines of the given numbers the smallest hashes of its runs of words, `COMMON_RUNS` more than its word edits can change.

    Similar lines that both repeat runs of their own may have but one run in
    common, so such lines give each hash in as many forms. Returns the hashes and
    the numbers of their lines.
    """
    each, first = word_hashes(data, found.sums, found.starts, found.ends)
    rolled = np.zeros(max(len(each) - RUN + 1, 0), np.uint64)
    for k in range(RUN):
        rolled = mix(rolled + each[k : k + len(rolled)])
    runs = found.words[long] - RUN + 1
    number = np.repeat(np.arange(len(long)), runs)
    at = np.arange(len(number)) + np.repeat(first[long] - (np.cumsum(runs) - runs), runs)
    # One sort of all runs by line and hash; a block has fewer than 2**20 long lines.
    ordered = np.sort(number.astype(np.uint64) << np.uint64(44) | rolled[at] >> np.uint64(20))
    ordered = ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered
    number = (ordered >> np.uint64(44)).astype(np.int64)
    distinct = np.bincount(number, minlength=len(long))
    rank = np.arange(len(number)) - (np.cumsum(distinct) - distinct)[number]
    chosen = rank < (found.words[long] // WORDS_PER_EDIT * RUN + COMMON_RUNS)[number]
    keys, number = mix(ordered[chosen] & np.uint64((1 << 44) - 1)), number[chosen]
    repeating = (distinct < runs)[number]
    more = [mix(keys[repeating] + np.uint64(i)) for i in range(1, COMMON_RUNS)]
    return np.concatenate([keys, *more]), long[np.concatenate([number, *[number[repeating]] * len(more)])]
