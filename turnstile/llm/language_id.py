"""Language identification with a small convolutional network over bytes, trained on labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.text_bytes import Block, blocks, text_column

#: Labelled texts per language that the network is fitted to, about; one window of each.
FIT_TEXTS = 2000

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12


def _convolve(tables: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Filter responses (window, position, filter); each filter sums a weight for the byte at each of its places."""
    size = windows.shape[1] - len(tables) + 1
    found = tables[0][windows[:, :size]]
    for at, table in enumerate(tables[1:], 1):
        found += table[windows[:, at : at + size]]
    return found


class ByteNetwork(NamedTuple):
    """Filters of several widths, max pooling over each window, and a softmax layer."""

    languages: list[str]
    filters: list[list[np.ndarray]]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([_convolve(tables, windows).max(1) for tables in self.filters], 1)
        return softmax(pooled @ self.weights + self.bias)

    def texts(self, block: Block) -> np.ndarray:
        """Mean probabilities of each row over all its windows, weighted by their bytes."""
        sizes = np.diff(block.offsets)
        step = WINDOW - max(WIDTHS) + 1
        number = np.maximum(-(-(sizes - WINDOW + step) // step), 1)
        row = np.repeat(np.arange(len(sizes)), number)
        first = block.offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)) * step
        length = np.minimum(block.offsets[row + 1] - first, WINDOW)
        data = np.concatenate([block.data, np.zeros(WINDOW, np.uint8)])
        sums = np.zeros((len(sizes), len(self.languages)))
        for at in range(0, len(row), 256):
            own = slice(at, at + 256)
            places = np.arange(WINDOW)
            windows = data[first[own, None] + places] * (places < length[own, None])
            np.add.at(sums, row[own], self.probabilities(windows) * np.maximum(length[own, None], 1))
        return sums / sums.sum(1, keepdims=True)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _windows(texts: list[bytes], random: np.random.Generator) -> np.ndarray:
    """Texts cut to one window each, half of them to a shorter piece, so that short texts are learnt too."""
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for window, text in zip(windows, texts):
        most = int(random.integers(8, WINDOW)) if random.random() < 0.5 else WINDOW
        piece = np.frombuffer(text[:most], np.uint8)
        window[: len(piece)] = piece
    return windows


def train(texts: list[bytes], labels: list[str], epochs: int = 12, rate: float = 0.02) -> ByteNetwork:
    """Fit the network by Adam on mini-batches; the same texts in the same order give the same network."""
    random = np.random.default_rng(7)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    weight = 1 / np.bincount(target, minlength=len(languages))[target]
    filters = [[random.normal(0, 0.3, (256, FILTERS)).astype(np.float32) for _ in range(width)] for width in WIDTHS]
    weights = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    net = ByteNetwork(languages, filters, weights, np.zeros(len(languages), np.float32))
    parameters = [table for tables in filters for table in tables] + [net.weights, net.bias]
    means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        windows, order = _windows(texts, random), random.permutation(len(texts))
        for at in range(0, len(order), 64):
            own = order[at : at + 64]
            x, pooled, places = windows[own], [], []
            for tables in filters:
                found = _convolve(tables, x)
                places.append(found.argmax(1))
                pooled.append(found.max(1))
            features = np.concatenate(pooled, 1)
            error = softmax(features @ net.weights + net.bias)
            error[np.arange(len(own)), target[own]] -= 1
            error *= (weight[own] / weight[own].sum())[:, None]
            back = error @ net.weights.T
            gradients = []
            for number, tables in enumerate(filters):
                part = back[:, number * FILTERS : (number + 1) * FILTERS]
                for k in range(len(tables)):
                    gradient = np.zeros_like(tables[k])
                    np.add.at(gradient, (np.take_along_axis(x, places[number] + k, 1), np.arange(FILTERS)[None, :]), part)
                    gradients.append(gradient)
            gradients += [features.T @ error, error.sum(0)]
            step += 1
            for p, g, m, s in zip(parameters, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, texts_per_language: int = FIT_TEXTS) -> ByteNetwork | None:
    """Train on one window each of about `texts_per_language` texts (text, lang) per language; None without any.

    Rows and windows are chosen by a hash of the text, so the same table gives
    the same network however it is partitioned. Repeated rows count once. Rows without text or language are
    left out.
    """
    rows = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", "text")
    key = F.xxhash64("text", "lang")
    counts = rows.select("lang", key.alias("key")).distinct().groupBy("lang").count().collect()
    if not counts:
        return None
    parts = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, texts_per_language / row["count"]))])
    start = F.pmod(F.shiftright(key, 20), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    chosen = rows.where(F.pmod(key, F.lit(1 << 20)) < parts[F.col("lang")] * (1 << 20))
    piece = F.substring("text", start.cast("int") + 1, F.lit(WINDOW))
    sample = chosen.select("lang", piece.alias("text"), key.alias("key")).dropDuplicates(["key"]).orderBy("key").collect()
    return train([row["text"].encode() for row in sample], [row["lang"] for row in sample])


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Add lang_pred and score, the network's probability for it over all windows of the whole text.

    A text that is null or has no letter is `und` with score 0, and so is every
    text if there was nothing to learn from. Columns of these names are replaced.
    """
    if net is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [net.texts(block) for block in blocks(text_column(pa.record_batch([texts], ["text"]), "text"))]
        chances = np.concatenate([np.zeros((0, len(net.languages))), *found])
        names = pa.array(net.languages, pa.string()).take(pa.array(chances.argmax(1)))
        return pa.StructArray.from_arrays([names, pa.array(np.minimum(chances.max(1), 1.0))], ["lang", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("lang_pred", predict("text")).withColumn("score", F.when(has_letter, F.col("lang_pred.score")).otherwise(0.0))
    return found.withColumn("lang_pred", F.when(has_letter, F.col("lang_pred.lang")).otherwise("und"))
