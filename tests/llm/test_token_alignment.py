"""Alignment of two tokenizers against a walk over the tokens of each whole text, and perfect hashing against a dictionary."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from turnstile.llm import pair_counts
from turnstile.llm.perfect_hash import ShardedHash, build_tables

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

TEXTS = [
    None,
    "",
    " ",
    "a  b   c    d",
    "  leading and trailing  ",
    "a ▁ mark that the second tokenizer reads as a space",
    "<s> </s> <|endoftext|> are plain text here",
    "tab\t b \n c\n\n d  ",
    "日本語 テスト é è 😀😀 x",
    "I don't know 1234567 of 's",
    "I don't know 1234567 of 's",
    "ab cd  e " * 600_000 + "é",
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


class Plain:
    """Both tokenizers applied to whole texts."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, decoders

        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.first.decoder = decoders.ByteLevel()
        self.second = SentencePieceProcessor(model_file=second)

    def first_ends(self, text: str) -> list[tuple[int, int]]:
        """Ids with the byte at which each ends; the encoder knows each token's characters."""
        encoded = self.first.encode(text, add_special_tokens=False)
        from_names, at = [], 0
        for i, name in zip(encoded.ids, encoded.tokens):
            at += len(name)  # a byte-level entry has one character per byte
            from_names.append((i, at))
        return from_names

    def second_ends(self, text: str) -> list[tuple[int, int]]:
        found, at = [], 0
        for i in self.second.encode(text):
            at += 1 if self.second.is_byte(i) else len(self.second.id_to_piece(i).replace("▁", " ").encode())
            found.append((i, at))
        return found

    def align(self, text: str | None) -> tuple | None:
        if not text or "▁" in text:
            return None
        a, b = self.first_ends(" " + text), self.second_ends(text)
        links, groups, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            end_a, end_b = a[i][1], b[j][1]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append("|".join(",".join(str(t) for t, _ in s) for s in (a[first_i:i], b[first_j:j])))
                first_i, first_j = i, j
        return len(a), len(b), len(groups), links, ";".join(groups)

    def documents(self, rows: list[tuple]) -> list[tuple]:
        aligned = [(i, self.align(text)) for i, text in rows]
        count = Counter(pair for _, found in aligned if found for pair in set(found[3]))
        most: dict = {}
        for (a, _), n in count.items():
            most[a] = max(n, most.get(a, 0))
        result = []
        for i, found in aligned:
            if found is None:
                result.append((i, 0, 0, 0, 0, 0, 0, ""))
                continue
            links = found[3]
            best = sum(count[pair] == most[pair[0]] for pair in links)
            result.append((i, *found[:3], len(links), best, sum(count[p] for p in links), sha256(found[4].encode()).hexdigest()))
        return sorted(result)


def test_odd_and_long_texts(spark, files):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pair_counts.align_documents(docs, pair_counts.Tokenizers.read(*files)).select(COLUMNS)
    assert sorted(map(tuple, found.collect())) == Plain(*files).documents(rows)


def test_many_parts_sums_and_passes(spark, files, odd, monkeypatch):
    """Few pairs a pass and few rows a sum, so that each step runs several times."""
    monkeypatch.setattr(pair_counts, "FAN_IN", 2)
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    found = pair_counts.align_documents(docs.repartition(5), pair_counts.Tokenizers.read(*files), pairs_per_pass=20_000)
    assert sorted(map(tuple, found.select(COLUMNS).collect())) == Plain(*files).documents(list(map(tuple, docs.collect())))


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pair_counts.align_documents(docs, pair_counts.Tokenizers.read(*files)).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 50_000))
    shards = keys % 3
    table = ShardedHash.join({s: build_tables(keys[shards == s]) for s in (0, 2)}, 3)
    found = table.find(keys, shards)
    assert sorted(found[shards != 1].tolist()) == list(range(int((shards != 1).sum())))
    assert (found[shards == 1] == -1).all() and (table.find(keys + (1 << 31), shards) == -1).all()
    assert table.keys[found[shards != 1]].tolist() == keys[shards != 1].tolist()
