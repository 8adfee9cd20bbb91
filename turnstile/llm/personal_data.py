"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The same number often comes again in another form, without its country
code, say. So all number-like spans of a document form a field: neighbours are
tied as in a chain, and spans with the same digits are tied however far apart.
Loopy message passing then settles their labels together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Texts that the field's weights are fitted to, about.
FIT_TEXTS = 20_000

#: Chance from which on a span that no pattern finds is reported, and rounds of messages at most.
LEAST_CHANCE, ROUNDS = 0.8, 20

#: Spans count as similar if their last digits agree; fewer digits agree by chance.
SHARED_DIGITS = 7

#: Pairs of similar spans with equal labels that training starts from: two labels of one number hardly ever differ.
SAME_LABEL_PAIRS = 100_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])+")
_MARKED = re.compile(r"[@0-9]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(2 * x - 9 * (x > 4) for x in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) that the patterns find, by start and kind; `kind` is a place in KINDS."""
    if not _MARKED.search(text):
        return []
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, 0, last))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = digits_of(match[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(digits_of(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidate_spans(text: str, known: list[Span]) -> list[Span]:
    """Number-like spans that overlap none of the known ones, with -1 for their kind."""
    found, at = [], 0
    for match in _NUMBER.finditer(text):
        while at < len(known) and known[at][2] <= match.start():
            at += 1
        if len(digits_of(match[0])) >= SHARED_DIGITS and not any(a < match.end() and match.start() < b for a, _, b in known[at : at + 4]):
            found.append((match.start(), -1, match.end()))
    return found


def features(text: str, span: Span) -> np.ndarray:
    """What a span looks like, without the signs by which the patterns know their kind."""
    inside, before = text[span[0] : span[2]].lstrip("+"), text[max(span[0] - 12, 0) : span[0]].rstrip("+")
    digits = len(digits_of(inside))
    signs = [inside.count(x) > 0 for x in " -.()@"]
    sizes = [digits < 9, 9 <= digits <= 11, 12 <= digits <= 15, digits > 15]
    return np.array([1, *signs, *sizes, before.rstrip().endswith((":", "=", "#")), bool(re.search(r"[A-Za-z]$", before))], float)


class Field(NamedTuple):
    """Log-potentials over the labels none, email, ip, card and phone."""

    looks: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def chances(self, text: str, spans: list[Span]) -> np.ndarray:
        """The chance of each label for each span; those with a known kind are fixed."""
        labels = len(KINDS) + 1
        own = np.array([features(text, span) @ self.looks for span in spans])
        for row, (_, kind, _) in zip(own, spans):
            if kind >= 0:
                row[np.arange(labels) != kind + 1] = -50
        edges = [(i, i + 1, self.chain) for i in range(len(spans) - 1)]
        edges += [(i, j, self.skip) for i, j in similar_spans(text, spans)]
        messages = np.zeros((2 * len(edges), labels))
        ends = np.array([(a, b) for a, b, _ in edges] + [(b, a) for a, b, _ in edges], int).reshape(-1, 2)
        potentials = np.array([p for *_, p in edges] + [p.T for *_, p in edges]).reshape(-1, labels, labels)
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, ends[:, 1], messages)
            back = np.roll(messages, len(edges), axis=0)
            sent = np.logaddexp.reduce((belief[ends[:, 0]] - back)[:, :, None] + potentials, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            change, messages = np.abs(sent - messages).max(initial=0), (sent + messages) / 2
            if change < 1e-4:
                break
        belief = own.copy()
        np.add.at(belief, ends[:, 1], messages)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def similar_spans(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Each span with the one before it that has the same last digits: a chain through all of them."""
    latest: dict[str, int] = {}
    found = []
    for at, (start, _, end) in enumerate(spans):
        digits = digits_of(text[start:end])[-SHARED_DIGITS:]
        if len(digits) == SHARED_DIGITS:
            if digits in latest:
                found.append((latest[digits], at))
            latest[digits] = at
    return found


def _ratios(counts: np.ndarray) -> np.ndarray:
    """Log of how much more often two labels meet than they would by chance."""
    counts = counts + counts.T + 0.5
    share = counts / counts.sum()
    return np.log(share) - np.log(share.sum(0)[:, None] * share.sum(0))


def train(examples: list[tuple[str, list[Span]]], rounds: int = 300) -> Field:
    """Fit the weights to spans labelled by the patterns; those that no pattern knows count as none of the kinds.

    Ties between similar spans are learnt from spans of known kinds only, since
    the others are what the field is to find.
    """
    labels = len(KINDS) + 1
    chain, skip = np.zeros((labels, labels)), np.zeros((labels, labels))
    rows, target = [], []
    for text, spans in examples:
        rows += [features(text, span) for span in spans]
        target += [kind + 1 for _, kind, _ in spans]
        for (_, a, _), (_, b, _) in zip(spans, spans[1:]):
            chain[a + 1, b + 1] += 1
        for i, j in similar_spans(text, spans):
            if min(spans[i][1], spans[j][1]) >= 0:
                skip[spans[i][1] + 1, spans[j][1] + 1] += 1
    skip += np.eye(labels) * SAME_LABEL_PAIRS
    width = len(features("", (0, 0, 0)))
    x, y = np.array(rows).reshape(-1, width), np.eye(labels)[np.array(target, int)]
    looks = np.zeros((width, labels))
    for _ in range(rounds if len(x) else 0):
        scores = x @ looks
        chances = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        looks -= 0.5 * (x.T @ (chances - y) / len(x) + 1e-3 * looks)
    return Field(looks, _ratios(chain), _ratios(skip))


def labelled_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that the field adds."""
    known = pattern_spans(text)
    more = candidate_spans(text, known)
    if not more:
        return known, []
    spans = sorted(known + more)
    chances = field.chances(text, spans)
    return known, [(start, int(c[1:].argmax()), end) for (start, kind, end), c in zip(spans, chances) if kind < 0 and c[1:].max() >= LEAST_CHANCE]


def fit(docs: DataFrame) -> Field:
    """Train on about `FIT_TEXTS` texts that hold digits or an @, chosen by a hash of the text."""
    marked = docs.where(F.col("text").rlike("[@0-9]")).select("text")
    part = min(1.0, FIT_TEXTS / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part * (1 << 20)).dropDuplicates(["text"])

    @F.arrow_udf("array<struct<context: string, start: int, kind: int, end: int>>")
    def examples(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            known = pattern_spans(text)
            spans = sorted(known + candidate_spans(text, known))
            found.append([{"context": text[max(a - 12, 0) : b], "start": min(a, 12), "kind": k, "end": min(a, 12) + b - a} for a, k, b in spans])
        return pa.array(found, pa.list_(pa.struct([("context", pa.string()), ("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))

    rows = chosen.select(F.xxhash64("text").alias("key"), examples("text").alias("spans")).where(F.size("spans") > 0).orderBy("key").collect()
    together = []
    for row in rows:
        text, spans = "", []
        for x in row["spans"]:
            spans.append((len(text) + x["start"], x["kind"], len(text) + x["end"]))
            text += x["context"] + "\n"
        together.append((text, spans))
    return train(together)


def personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Add `found` and `added` to doc_id and text: lists of (kind, start, end) by start, then kind.

    Places are characters from 0, ends exclusive. `found` has what the patterns
    find, `added` what the field adds. Null and empty texts have neither.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("struct<found: array<struct<kind: string, start: int, end: int>>, added: array<struct<kind: string, start: int, end: int>>>")
    def find(texts: pa.Array) -> pa.Array:
        both: tuple[list, list] = ([], [])
        for text in texts.to_pylist():
            for spans, into in zip(labelled_spans(text or "", field), both):
                into.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
        return pa.StructArray.from_arrays([pa.array(x, pa.list_(span)) for x in both], ["found", "added"])

    return docs.select("doc_id", "text", find("text").alias("x")).select("doc_id", "text", "x.*")


def personal_data_digests(docs: DataFrame, field: Field) -> DataFrame:
    """Per document the number of patterns' finds of each kind, a digest of them, and all spans as text."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def ordered(spans: Column) -> Column:
        order = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.array_position(F.lit(list(KINDS)), x["kind"]).alias("nth"), x["kind"].alias("kind"), x["end"].alias("end")))
        return F.array_sort(order)

    found = personal_data(docs, field)
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(joined(F.col("found")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(ordered(F.concat("found", "added"))).alias("spans"))
