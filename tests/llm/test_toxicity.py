"""Toxicity chains: learning from labelled texts made up here, with nulls and conflicting labels."""

from __future__ import annotations

import numpy as np

from turnstile.llm.toxicity import fit, logistic_regression, score

CATEGORIES = ["rude", "toxic"]


def test_regression_in_slices_finds_the_optimum():
    """At the optimum the penalised gradient is zero, however the rows are cut."""
    random = np.random.default_rng(1)
    x, extra = random.integers(0, 2, (2500, 5), np.uint8), random.random((2500, 1))
    y = (random.random(2500) < 0.2 + 0.5 * x[:, 0]).astype(float)
    weights = logistic_regression(x, extra, y)
    full = np.column_stack([x, extra, np.ones(2500)])
    ridge = np.array([1.0] * 6 + [1e-3])
    gradient = full.T @ (1 / (1 + np.exp(-full @ weights)) - y) + ridge * weights
    assert np.abs(gradient).max() < 1e-4 and weights[0] > 1.5


def texts(spark):
    """Of 600 texts each third is rude, and half of those are toxic; then one without text and one that is empty."""
    rows = [(i, f"word{i % 7} some text {'dolt' if i % 3 == 0 else 'friend'} {'menace' if i % 6 == 0 else 'greeting'} of {i}") for i in range(600)]
    return spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")


def test_chain_learns_both_categories(spark):
    docs = texts(spark)
    labels = [(i, int(i % 3 == 0), int(i % 6 == 0)) for i in range(400)]
    # A null label is left out, and the higher one of two counts.
    odd = [(400, None, 1), (0, 0, 0), (6, 0, 0), (None, 1, 1)]
    chain = fit(docs, spark.createDataFrame(labels + odd, "doc_id long, rude int, toxic int"), CATEGORIES)
    found = {r.doc_id: (r.rude > 0.5, r.toxic > 0.5) for r in score(docs, chain, CATEGORIES).collect()}
    assert found == {i: (i % 3 == 0, i % 6 == 0) for i in range(600)} | {600: (False, False), 601: (False, False)}


def test_nothing_to_learn_from(spark):
    docs, labels = texts(spark), spark.createDataFrame([], "doc_id long, rude int, toxic int")
    assert fit(docs, labels, CATEGORIES) is None
    assert score(docs, None, CATEGORIES).where("rude + toxic > 0").count() == 0
