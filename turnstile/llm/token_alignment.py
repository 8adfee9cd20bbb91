"""Aligns the tokens that two tokenizers make of one text, by the bytes they cover.

The first tokenizer is a byte-level one in the JSON format of the tokenizers library
and reads a space and the text; the second is a sentencepiece model, which puts the
space there itself. A token of one is linked with each token of the other that shares
bytes with it. Places where tokens of both end cut the tokens into groups.

Texts are cut before each single space with a visible character after it. No token of
either tokenizer reaches over such a place, so each distinct piece is encoded once per
worker, and the pieces' tokens put together are those of the text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnstile.llm.text_bytes import BLOCK_BYTES, Block, blocks, span_hashes

#: Distinct pieces that a worker remembers before it drops those met only once; about 80 MB.
KNOWN_PIECES = 400_000

#: New pieces that are encoded as one text.
PIECES_AT_ONCE = 500

#: Bytes that may follow a space at a cut: visible ASCII, and the lead byte of the Latin letters À to ÿ.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3] = True


class Links(NamedTuple):
    """Aligned rows from `first` on. `pairs` are the distinct linked pairs of each row, `times` how often each occurs there."""

    first: int
    n_first: np.ndarray
    n_second: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    differs: np.ndarray
    rows: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _byte_level() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and number the other bytes from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_pairs(definition: str, spelled: list[bytes]) -> Callable[[str], list[int]] | None:
    """A faster encoder with the same merges, if the file is plain byte-pair encoding with ids in the order of merges."""
    from tiktoken import Encoding

    parts = json.loads(definition)
    level, model = parts.get("pre_tokenizer") or {}, parts["model"]
    plain = level.get("type") == "ByteLevel" and level.get("use_regex") and not level.get("add_prefix_space")
    if not plain or model["type"] != "BPE" or parts.get("normalizer") or model.get("ignore_merges"):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    added = {t["id"] for t in parts.get("added_tokens", [])}
    ranks = {b: i for i, b in enumerate(spelled) if i not in added}
    if merged != sorted(set(merged)) or len(merged) + 256 != len(ranks):
        return None
    return Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class _Tokens:
    """A tokenizer's token bytes, and the token ids of known pieces. Piece 0 has no tokens."""

    def __init__(self, encode, token_bytes: list[bytes]):
        self._encode, self._bytes = encode, token_bytes
        self.widths = np.array([len(b) for b in token_bytes], np.int64)
        self.names = pa.array([str(i) for i in range(len(token_bytes))])
        self._counts, self._ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def keep(self, slots: np.ndarray) -> None:
        """Forget all pieces but these, which get the slots from 0 on."""
        self._counts, self._ids = self._counts[slots], self.of(slots)[0]

    def learn(self, pieces: list[bytes]) -> np.ndarray:
        """Keep the ids of pieces that may stand in one text; returns which of them the tokens don't spell exactly."""
        differs = np.zeros(len(pieces), bool)
        counts, ids = [self._counts], [self._ids]
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[at : at + PIECES_AT_ONCE]
            text = b"".join(some)
            found = self._encode(text.decode())
            if b"".join([self._bytes[i] for i in found]) == text:
                token_ends = np.cumsum(self.widths[found])
                last = np.searchsorted(token_ends, np.cumsum([len(p) for p in some]), "right")
                counts.append(np.diff(last, prepend=0))
            elif len(some) > 1:
                counts.append(self._counts[:0])
                self._counts, self._ids = np.concatenate(counts), np.concatenate(ids)
                differs[at : at + len(some)] = [self.learn([p])[0] for p in some]
                counts, ids, found = [self._counts], [self._ids], []
            else:
                differs[at] = True
                counts.append(np.array([len(found)]))
            ids.append(np.array(found, np.int32))
        self._counts, self._ids = np.concatenate(counts), np.concatenate(ids)
        return differs

    def of(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and how many come before each piece."""
        counts, starts = self._counts[slots], (np.cumsum(self._counts) - self._counts)[slots]
        ends = np.cumsum(counts)
        before = np.concatenate([[0], ends])
        return self._ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], counts)], before


class Aligner:
    """Both tokenizers of one worker, with the pieces that they have met."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        first = Tokenizer.from_str(definition)
        first.no_truncation()
        first.no_padding()
        first.encode_special_tokens = True
        level = _byte_level()
        vocabulary = [first.id_to_token(i) or "" for i in range(first.get_vocab_size())]
        spelled = [bytes(map(level.get, t)) if all(c in level for c in t) else t.encode() for t in vocabulary]
        by_library = lambda text: first.encode(text, add_special_tokens=False).ids
        self.first = _Tokens(_byte_pairs(definition, spelled) or by_library, spelled)

        second = SentencePieceProcessor(model_proto=model)
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        spelled = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.second = _Tokens(lambda text: second.encode(text[1:]), spelled)
        self._cuts = not any(" " in s.lstrip(b" ").decode(errors="replace") for s in spelled)
        self._slots: dict[int, int] = {}
        self._differs, self._met = np.zeros(1, bool), np.zeros(1, np.int32)

    @property
    def pair_kinds(self) -> int:
        """All pairs (a, b) of ids are numbered a * len(second vocabulary) + b, below this."""
        return len(self.first.widths) * len(self.second.widths)

    def _forget(self) -> None:
        """Drop the pieces met in a single block, or all if the others alone fill half of the memory."""
        again = self._met > 1
        again[0] = True
        kept = np.flatnonzero(again) if again.sum() < KNOWN_PIECES // 2 else np.zeros(1, np.int64)
        place = np.zeros(len(again), np.int64)
        place[kept] = np.arange(len(kept))
        self._slots = {h: int(place[s]) for h, s in self._slots.items() if place[s]}
        self._differs, self._met = self._differs[kept], np.minimum(self._met[kept], 1)
        self.first.keep(kept)
        self.second.keep(kept)

    def _starts(self, data: np.ndarray) -> np.ndarray:
        """Whether a piece may start at each byte."""
        fresh = np.zeros(len(data), bool)
        if self._cuts:
            fresh[1:-1] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & _VISIBLE[data[2:]]
        return fresh

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the block's pieces in order, and where each row's pieces begin."""
        data = block.data
        fresh = self._starts(data)
        fresh[block.offsets[:-1]] = True
        starts = np.flatnonzero(fresh)
        ends = np.append(starts[1:], len(data))
        distinct, at, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        hashes = distinct.tolist()
        if len(self._slots) + len(hashes) > KNOWN_PIECES:
            self._forget()
        new = [i for i, h in enumerate(hashes) if h not in self._slots]
        if new:
            raw, where = data.tobytes(), at[new]
            pieces = [raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())]
            self._slots.update(zip([hashes[i] for i in new], range(len(self._differs), len(self._differs) + len(new))))
            self._differs = np.concatenate([self._differs, self._learn(pieces)])
            self._met = np.concatenate([self._met, np.zeros(len(new), np.int32)])
        slots = np.fromiter((self._slots[h] for h in hashes), np.int64, len(hashes))
        self._met[slots] += 1
        return slots[inverse], np.searchsorted(starts, block.offsets)

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        """Encode runs of pieces together where a text could be cut between them, and all others alone."""
        joins = [self._cuts and p[-1] != 0x20 and bool(_VISIBLE[p[1]]) for p in pieces]
        differs, at = [], 0
        for joined, run in groupby(joins):
            some = pieces[at : at + len(list(run))]
            for part in [some] if joined else [[p] for p in some]:
                differs.append(self.first.learn(part) | self.second.learn(part))
            at += len(some)
        return np.concatenate(differs)

    def _links(self, block: Block, with_groups: bool) -> Links:
        slots, rows = self._pieces(block)
        n = len(rows) - 1
        differs = np.add.reduceat(self._differs[slots], rows[:-1]) > 0 if n else np.zeros(0, bool)
        slots[np.repeat(differs, np.diff(rows))] = 0
        (a, a_before), (b, b_before) = self.first.of(slots), self.second.of(slots)
        # Every byte at which a token ends is the end of exactly one link.
        ends_a, ends_b = np.cumsum(self.first.widths[a]), np.cumsum(self.second.widths[b])
        marks = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] |= 2
        ends = np.flatnonzero(marks)
        is_a, is_b = marks[ends] & 1, marks[ends] >> 1
        until_a, until_b = np.cumsum(is_a, dtype=np.int64), np.cumsum(is_b, dtype=np.int64)
        pair = a[until_a - is_a].astype(np.int64) * len(self.second.widths) + b[until_b - is_b]
        row_bytes = np.concatenate([[0], ends_a])[a_before[rows]]
        row_links = np.searchsorted(ends, row_bytes, "right")
        row_of = np.repeat(np.arange(n), np.diff(row_links))
        both = np.flatnonzero(is_a & is_b)
        row_groups = np.searchsorted(both, row_links)
        distinct, times = np.unique(row_of * self.pair_kinds + pair, return_counts=True)
        names: list[str] = [""] * n
        if with_groups and len(both):
            sides = [
                pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, until[both]), pa.int32()), tokens.names.take(pa.array(ids))), ",")
                for tokens, ids, until in ((self.first, a, until_a), (self.second, b, until_b))
            ]
            groups = pc.binary_join_element_wise(*sides, "|")
            names = pc.binary_join(pa.ListArray.from_arrays(pa.array(row_groups, pa.int32()), groups), ";").to_pylist()
        return Links(
            block.first,
            np.diff(a_before[rows]),
            np.diff(b_before[rows]),
            np.diff(row_groups),
            names,
            differs,
            distinct // self.pair_kinds,
            distinct % self.pair_kinds,
            times,
        )

    def _long_links(self, block: Block, with_groups: bool) -> Links:
        """One long text, aligned section by section."""
        cuts = np.flatnonzero(self._starts(block.data))
        wanted = np.searchsorted(cuts, np.arange(BLOCK_BYTES, len(block.data), BLOCK_BYTES))
        bounds = [0, *np.unique(cuts[wanted[wanted < len(cuts)]]).tolist(), len(block.data)]
        parts = [self._links(Block(0, block.data[a:b], np.array([0, b - a])), with_groups) for a, b in zip(bounds, bounds[1:])]
        differs = np.array([any(p.differs[0] for p in parts)])
        if differs[0]:
            parts = parts[:0]
        sums = [np.array([sum(int(getattr(p, n)[0]) for p in parts)]) for n in ("n_first", "n_second", "n_groups")]
        pairs, inverse = np.unique(np.concatenate([np.zeros(0, np.int64), *[p.pairs for p in parts]]), return_inverse=True)
        times = np.bincount(inverse, np.concatenate([[], *[p.times for p in parts]]), len(pairs)).astype(np.int64)
        names = [";".join(p.groups[0] for p in parts) if with_groups else ""]
        return Links(block.first, *sums, names, differs, np.zeros(len(pairs), np.int64), pairs, times)

    def align(self, texts: pa.Array, with_groups: bool) -> Iterator[Links]:
        """Links of all rows in order; null texts, and texts that the tokens don't spell exactly, have none."""
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.binary_join_element_wise(none, pc.fill_null(texts.cast(pa.large_string()), none), space)
        for block in blocks(spaced):
            long = len(block.data) > 2 * BLOCK_BYTES
            yield self._long_links(block, with_groups) if long else self._links(block, with_groups)


@lru_cache(1)
def aligner(definition: str, model: bytes) -> Aligner:
    """This worker's aligner, kept between tasks."""
    return Aligner(definition, model)
