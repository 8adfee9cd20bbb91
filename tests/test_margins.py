"""Analyses of the current ledger against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import plain_ledger as plain
from compare import assert_same_rows
from turnstile.operators.margins import abc_classes
from turnstile.operators.sketches import merge_summaries, quantile_summaries, summary_quantiles
from turnstile.plans import core

BLANK = dt.date(1753, 1, 1)


@pytest.fixture(params=["sf0001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def current(folder: str) -> list[dict]:
    """Transactions of all live entries with a posting time, with their entry number and day."""
    found = []
    for entry, m in plain.live(plain.messages(folder)).items():
        t = plain.transaction(m["p"]["after"]) | {"entry": entry}
        if t["time"] is not None:
            found.append(t | {"day": t["time"].date()})
    return found


def labels(spark, folder: str) -> tuple[dict, dict]:
    """Category name by item and country by customer."""
    codes = {r["code"]: r["name"] for r in core.code_dimensions(spark, folder).where("dimension = 'category'").collect()}
    items = {r[0]: codes.get(r["item_category_code_from_item"], "UNKNOWN") for r in core.item_dimension(spark, folder).collect()}
    return items, {r[0]: r["customer_country"] for r in core.customer_dimension(spark, folder).collect()}


def plain_classes(net: dict[str, float]) -> list[tuple]:
    ranked = sorted((i for i in net if net[i] > 0), key=lambda i: (-net[i], i))
    everything, above, rows = sum(net[i] for i in ranked), 0.0, []
    for rank, item in enumerate(ranked, 1):
        share = above / everything
        rows.append((item, net[item], rank, share, "A" if share < 0.8 else "B" if share < 0.95 else "C"))
        above += net[item]
    return rows + [(i, n, None, None, "C") for i, n in net.items() if n <= 0]


def test_item_classes_with_many_ties(spark):
    net = {f"i{n}": float(n % 7) for n in range(500)}
    frame = spark.createDataFrame(list(net.items()), "item string, amount double")
    assert_same_rows(abc_classes(frame, "item", "amount").collect(), plain_classes(net))
    assert abc_classes(frame.limit(0), "item", "amount").count() == 0


def within(values: list[float], answer: float, q: float) -> bool:
    """Whether an answer's rank is off by one hundredth of the values at most."""
    below, up_to = sum(v < answer for v in values), sum(v <= answer for v in values)
    return answer in values and below <= (q + 0.01) * len(values) and up_to >= (q - 0.01) * len(values)


def test_merged_quantiles_of_many_values(spark):
    """200,000 values in 50 periods of very different sizes, a third of them equal."""
    value = F.when(F.col("id") % 3 == 0, 7.0).otherwise(F.pmod(F.xxhash64("id"), F.lit(10_000)).cast("double"))
    rows = spark.range(200_000).select((F.sqrt("id") / 9).cast("int").alias("day"), value.alias("v"))
    merged = merge_summaries(merge_summaries(quantile_summaries(rows, "day", "v"), F.col("day") % 5), F.lit(0))
    found = merged.select(*summary_quantiles({"a": 0.5, "b": 0.9, "c": 0.99})).first()
    values = [r.v for r in rows.select("v").collect()]
    assert found.lines == len(values) and all(within(values, a, q) for a, q in zip(found[1:], (0.5, 0.9, 0.99)))
