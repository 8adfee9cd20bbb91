"""How many sequences of which document lengths to build, from a histogram of lengths alone.

The plan names no documents. It says which ranks among the documents of one
length go to which run of sequences, so its size depends on the sequence length
and not on the number of documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Length classes in which patterns are enumerated, and the most documents of a pattern.
CLASSES = 128
MOST_PARTS = 3

#: Documents under this share of a sequence are kept out of the patterns, to fill the gaps these leave.
FILLER_SHARE = 1 / 32


class Plan(NamedTuple):
    """Runs sorted by (length, first rank): ranks from `first` on go to `sequence`, `sequence` + 1, … at `offset`."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with the given ranks among those of their length."""
        at = np.searchsorted((self.length << 48) + self.first, (length << 48) + rank, "right") - 1
        return self.sequence[at] + rank - self.first[at], self.offset[at]


def length_patterns(total: int, most_parts: int, largest: int | None = None) -> list[tuple[int, ...]]:
    """All ways to write `total` as a sum of at most `most_parts` positive parts, largest first."""
    largest = min(largest or total, total)
    found = [(total,)] if total <= largest else []
    if most_parts > 1:
        for part in range(min(largest, total - 1), 0, -1):
            if part * most_parts < total:
                break
            found += [(part, *rest) for rest in length_patterns(total - part, most_parts - 1, part)]
    return found


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method; few entries of x are above 0."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while active.any():
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            negative = active & (trial <= 0)
            if not negative.any():
                x = trial
                break
            steps = x[negative] / np.maximum(x[negative] - trial[negative], 1e-300)
            x = x + steps.min() * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class _Sequences:
    """Sequences under construction, kept as runs of neighbours that look alike."""

    def __init__(self, counts: np.ndarray, size: int):
        self.left, self.size, self.made = counts.astype(np.int64).copy(), size, 0
        self.taken = np.zeros_like(self.left)
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        self.runs: list[tuple[int, int, int, int]] = []

    def open(self, n: int) -> tuple[int, int]:
        self.made += n
        return self.made - n, n

    def put(self, length: int, run: tuple[int, int], offset: int) -> None:
        self.runs.append((length, int(self.taken[length]), run[0], offset))
        self.taken[length] += run[1]
        self.left[length] -= run[1]

    def repeat(self, classes: list[list[int]], times: int) -> None:
        """Build `times` sequences with a document of each class; the last one is the longest that fits, whatever its class."""
        while times:
            lengths: list[int] = []
            for members in classes[:-1]:
                lengths += [x for x in members if self.left[x] > lengths.count(x)][-1:]
            gap = self.size - sum(lengths)
            lengths += [x for x in range(gap, 0, -1) if self.left[x] > lengths.count(x)][:1]
            if len(lengths) < len(classes):
                return
            n = min(times, *(int(self.left[x]) // lengths.count(x) for x in lengths))
            run, offset = self.open(n), 0
            for x in lengths:
                self.put(x, run, offset)
                offset += x
            self.free[self.size - offset].append(run)
            times -= n

    def best_fit(self) -> None:
        """Put what is left where it fills a gap best, longest first, into new sequences where no gap is wide enough."""
        for length in range(len(self.left) - 1, 0, -1):
            while self.left[length]:
                gap = next((g for g in range(length, self.size) if self.free[g]), self.size)
                each = min(gap // length, int(self.left[length]))
                wanted = int(self.left[length]) // each
                base, n = self.open(wanted) if gap == self.size else self.free[gap].pop()
                if n > wanted:
                    self.free[gap].append((base + wanted, n - wanted))
                    n = wanted
                for k in range(each):
                    self.put(length, (base, n), self.size - gap + k * length)
                self.free[gap - each * length].append((base, n))


def packing_plan(counts: np.ndarray, size: int) -> Plan:
    """Pack documents, `counts[n]` of them with n tokens (0 < n <= size), into sequences of `size` tokens.

    Patterns of a few length classes that fill a sequence are fitted to the
    histogram by non-negative least squares, their repeat counts rounded down,
    and the documents left over put where they fit best.
    """
    state = _Sequences(counts, size)
    step = -(-size // CLASSES)
    classes = size // step
    least = max(1, int(size * FILLER_SHARE))
    members: list[list[int]] = [[] for _ in range(classes + 1)]
    for length in np.flatnonzero(counts[: classes * step + 1]).tolist():
        if length >= least:
            members[-(-length // step)].append(length)
    present = {i for i, m in enumerate(members) if m}
    patterns = [p for p in length_patterns(classes, MOST_PARTS) if present.issuperset(p)]
    if patterns:
        uses = np.zeros((classes + 1, len(patterns)))
        for at, pattern in enumerate(patterns):
            np.add.at(uses[:, at], list(pattern), 1)
        have = np.array([counts[m].sum() for m in members], float)
        for at in np.argsort(-(fit := nonnegative_least_squares(uses, have)), kind="stable").tolist():
            pattern = patterns[at]
            left = {c: int(state.left[members[c]].sum()) // pattern.count(c) for c in set(pattern)}
            state.repeat([members[c] for c in pattern], min(int(fit[at]), *left.values()))
            if fit[at] < 1:
                break
    state.best_fit()
    runs = np.array(sorted(state.runs), np.int64).reshape(-1, 4)
    return Plan(*runs.T, state.made)
