"""Toxicity categories by a classifier chain of linear models over words and word stems."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import stored
from turnstile.llm.parity_sketch import long_lists
from turnstile.llm.text_bytes import Block, blocks, lower_ascii, span_hashes, text_column, word_bytes, words

#: Labelled documents that the models are fitted to, about, and the most telling words kept per category.
FIT_DOCUMENTS = 20_000
WORDS_PER_CATEGORY = 500

#: A word must occur in this many labelled documents, and be this many standard deviations from chance.
LEAST_DOCUMENTS, LEAST_SURPRISE = 4, 4.0

FOLDS = 5

#: Rows that are turned into floating-point numbers at a time.
SLICE = 1_000

#: Bytes of a word's beginning that count as features of their own, so that inflected forms are known by their stem.
STEMS = (4, 5, 6)

_LETTERS, _INSIDE = lower_ascii(), word_bytes()


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the block's words in lower case (A-Z) and of their beginnings, and where each row's hashes begin."""
    found = words(block, _INSIDE)
    ends = [found.ends, *(np.minimum(found.starts + size, found.ends) for size in STEMS)]
    each = [span_hashes(block.data, found.starts, end, _LETTERS) + np.uint64(k) for k, end in enumerate(ends)]
    return np.stack(each, 1).ravel().view(np.int64), found.rows * len(ends)


def logistic_regression(features: np.ndarray, earlier: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of both tables' columns, the last one for the constant, by Newton's method with a ridge penalty.

    Gradient and curvature are added up over slices of the rows, so the small-integer
    `features` are never copied whole.
    """
    size = features.shape[1] + earlier.shape[1] + 1
    weights, ridge = np.zeros(size) if start is None else start, np.full(size, penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        gradient, curvature = ridge * weights, np.diag(ridge)
        for at in range(0, len(y), SLICE):
            part = slice(at, at + SLICE)
            x = np.column_stack([features[part], earlier[part], np.ones(len(y[part]))])
            p = chance(x @ weights)
            gradient += x.T @ (p - y[part])
            x *= np.sqrt(p * (1 - p))[:, None]
            curvature += x.T @ x
        step = np.linalg.solve(curvature, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Chain(NamedTuple):
    """One linear model per category over telling words and the chances of the categories before it."""

    categories: list[str]
    vocabulary: np.ndarray
    models: list[np.ndarray]

    def features(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Which words of the vocabulary each row has."""
        found = np.zeros((len(rows) - 1, len(self.vocabulary)), np.uint8)
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            known = np.flatnonzero(self.vocabulary[at] == hashes)
            found[np.searchsorted(rows, known, "right") - 1, at[known]] = 1
        return found

    def chances(self, features: np.ndarray) -> np.ndarray:
        """The chance of each category, one column each."""
        found = np.zeros((len(features), 0))
        for model in self.models:
            own = chance(np.column_stack([features, found]) @ model[:-1] + model[-1])
            found = np.column_stack([found, own])
        return found


def train_chain(categories: list[str], vocabulary: np.ndarray, features: np.ndarray, labels: np.ndarray) -> Chain:
    """Fit the models in order. Each learns from out-of-fold chances of the earlier categories, as uncertain as those it will meet."""
    fold, earlier, models = np.arange(len(features)) % FOLDS, np.zeros((len(features), 0)), []
    for category in range(len(categories)):
        y, own = labels[:, category], np.zeros(len(features))
        models.append(logistic_regression(features, earlier, y))
        for k in range(FOLDS):
            rest, out = fold != k, fold == k
            part = logistic_regression(features[rest], earlier[rest], y[rest], start=models[-1])
            own[out] = chance(np.column_stack([features[out], earlier[out]]) @ part[:-1] + part[-1])
        earlier = np.column_stack([earlier, own])
    return Chain(categories, vocabulary, models)


def fit(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain | None:
    """Train on documents (doc_id, text) with labels (doc_id and a 0/1 column per category); None without any.

    About `FIT_DOCUMENTS` labelled documents are chosen by a hash of their id.
    Labels with nulls and documents without text are left out. Of several labels of
    one document the highest counts, for each category.
    """
    known = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in categories])
    part = min(1.0, FIT_DOCUMENTS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    names = ["doc_id", *categories, "words"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch, "text")):
                hashes, at = word_hashes(block)
                own = batch.slice(block.first, len(at) - 1)
                lists = long_lists([np.unique(hashes[a:b]).view(np.uint64) for a, b in zip(at[:-1], at[1:])])
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in names[:-1]), lists], names)

    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'`{c}` int' for c in categories)}, words array<long>"
    sample = stored(rows.mapInArrow(split, kinds), "toxicity")

    totals = sample.agg(F.count("*"), *[F.avg(c) for c in categories]).first()
    if not totals[0]:
        return None
    each = sample.select(*categories, F.explode("words").alias("word")).groupBy("word")
    counts = each.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where(F.col("n") >= LEAST_DOCUMENTS)
    telling: set[int] = set()
    for category, share in zip(categories, totals[1:]):
        if 0 < share < 1:
            surprise = F.abs(F.col(category) - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
            best = counts.withColumn("surprise", surprise).where(F.col("surprise") >= LEAST_SURPRISE)
            telling |= {row["word"] for row in best.orderBy(F.desc("surprise"), "word").limit(WORDS_PER_CATEGORY).collect()}
    vocabulary = np.array(sorted(telling), np.int64)
    kept = F.array_intersect("words", F.lit(vocabulary.tolist()).cast("array<long>"))
    fitted = sample.select(*categories, kept.alias("words")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    features = np.zeros((len(fitted), len(vocabulary)), np.uint8)
    for row, own in zip(features, fitted):
        row[np.searchsorted(vocabulary, own["words"])] = 1
    return train_chain(categories, vocabulary, features, np.array([list(row)[:-1] for row in fitted], float))


def score(docs: DataFrame, chain: Chain | None, categories: list[str]) -> DataFrame:
    """Per document: doc_id and the chance of each category, from the whole text.

    A null or wordless text has chance 0 in every category, and so has every
    text if there was nothing to learn from.
    """
    if chain is None:
        return docs.select("doc_id", *[F.lit(0.0).alias(c) for c in categories])

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(categories)))]
        for block in blocks(text_column(pa.record_batch([texts], ["text"]), "text")):
            hashes, rows = word_hashes(block)
            found.append(chain.chances(chain.features(hashes, rows)) * (np.diff(rows) > 0)[:, None])
        values = np.concatenate(found)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(categories)), pa.array(values.ravel()))

    scored = docs.select("doc_id", chances("text").alias("chances"))
    return scored.select("doc_id", *[F.col("chances")[i].alias(c) for i, c in enumerate(categories)])
