"""Batch tokenisation that encodes each distinct word once per worker.

A text is cut before every space that a visible ASCII or Latin character
follows. Tokenizers that split at white space before merging never join
characters over such a place, so the tokens of the pieces, put together, are
those of the whole text, however long it is. Pieces repeat much more often than
texts do; each worker keeps the tokens of the pieces it has met.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from turnstile.llm.text_bytes import Block, blocks, span_hashes

#: Distinct pieces a worker remembers before it starts afresh; about 150 MB.
KNOWN_PIECES = 1_000_000

#: Bytes that may follow a space at a cut: visible ASCII, and the lead byte of the Latin letters À to ÿ.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3] = True


class PieceEncoder:
    """Token ids of texts by a tokenizers file, without begin, end or other added tokens.

    Special strings inside texts are read as the file's library reads them by default.
    """

    def __init__(self, definition: str, keep_ids: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._keep_ids = keep_ids
        self._cuts = cuts_are_safe(definition)
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._lengths = np.zeros(1 << 12, np.int64)
        self._starts = np.zeros(1 << 12, np.int64)
        self._ids = np.zeros(1 << 14, np.int32)
        self._used = 0

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        first, size = len(self._slots), len(self._slots) + len(pieces)
        while size > len(self._lengths):
            self._lengths = np.concatenate([self._lengths, np.zeros_like(self._lengths)])
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        for at in range(0, len(pieces), 1024):
            encoded = self._tokenizer.encode_batch_fast(pieces[at : at + 1024], add_special_tokens=False)
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            own = slice(first + at, first + at + len(encoded))
            self._lengths[own] = lengths
            if self._keep_ids:
                self._starts[own] = self._used + np.cumsum(lengths) - lengths
                ids = np.fromiter((i for e in encoded for i in e.ids), np.int32, int(lengths.sum()))
                while self._used + len(ids) > len(self._ids):
                    self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
                self._ids[self._used : self._used + len(ids)] = ids
                self._used += len(ids)
        self._slots.update(zip(hashes, range(first, size)))

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the block's pieces in order, and where each row's pieces begin."""
        data = block.data
        fresh = np.zeros(len(data) + 1, bool)
        if self._cuts and len(data):
            fresh[: len(data) - 1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        fresh[block.offsets] = True
        fresh[-1] = False
        starts = np.flatnonzero(fresh)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        distinct, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        hashes = distinct.tolist()
        if len(self._slots) + len(hashes) > KNOWN_PIECES:
            self._forget()
        new = [i for i, h in enumerate(hashes) if h not in self._slots]
        if new:
            raw = data.tobytes()
            where = first[new]
            pieces = [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())]
            self._learn([hashes[i] for i in new], pieces)
        slots = np.fromiter((self._slots[h] for h in hashes), np.int64, len(hashes))
        return slots[inverse], np.searchsorted(starts, block.offsets)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        found = [np.zeros(0, np.int64)]
        for block in blocks(texts):
            slots, rows = self._pieces(block)
            sums = np.concatenate([[0], np.cumsum(self._lengths[slots])])
            found.append(sums[rows[1:]] - sums[rows[:-1]])
        return np.concatenate(found)

    def ids(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block of rows: its first row, all token ids, and where each row's ids begin."""
        for block in blocks(texts):
            slots, rows = self._pieces(block)
            lengths = self._lengths[slots]
            ends = np.cumsum(lengths)
            places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self._starts[slots] - (ends - lengths), lengths)
            yield block.first, self._ids[places], np.concatenate([[0], ends])[rows]


def cuts_are_safe(definition: str) -> bool:
    """Whether the tokenizer splits at white space first and no added token reaches over a space."""
    parts = json.loads(definition)
    before = parts.get("pre_tokenizer") or {}
    kinds = before.get("pretokenizers") or [before]
    splits = any(x.get("type") in ("Split", "Whitespace") or x.get("type") == "ByteLevel" and x.get("use_regex") for x in kinds)
    prefixes = any(x.get("add_prefix_space") for x in kinds)
    plain = all(not (x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"]) for x in parts.get("added_tokens", []))
    return splits and plain and not prefixes


def tokenizer_definition(path: str) -> str:
    """The content of a tokenizers JSON file on the driver; tasks receive it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def encoder(definition: str, keep_ids: bool) -> PieceEncoder:
    """This worker's encoder; a reused worker keeps it, with the pieces it knows, between tasks."""
    return PieceEncoder(definition, keep_ids)
