"""Label histories, late and stale days, baskets and retention against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import plain_ledger as plain
from compare import assert_same_rows
from turnstile.functions.rules import MISSING_LABEL_TOKENS
from turnstile.operators.behaviour import item_pairs, retention
from turnstile.sources.topics import read_topic_files
from turnstile.streaming.late_job import LateDaysStream


@pytest.fixture(params=["sf0001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def clean(label: str | None) -> str:
    plain_label = (label or "").strip(" ").lower()
    return "UNKNOWN" if not plain_label or plain_label in MISSING_LABEL_TOKENS else label


def test_late_events_with_a_restart_and_another_order(spark, folder, tmp_path):
    days = defaultdict(lambda: defaultdict(list))
    for t in plain.change_transactions(plain.messages(folder)):
        if t["time"] is not None:
            days[t["time"].date()][t["message"]["timestamp"].date()].append(t)
    expected = []
    for day, arrived in days.items():
        first, late = min(arrived), [t for on, ts in arrived.items() if on > min(arrived) for t in ts]
        sums = [plain.total(t[c] for t in late) for c in ("sales", "purchases", "quantity")]
        events = sum(map(len, arrived.values()))
        expected.append((day, first, max(arrived), events, len(late), *[None if s is None else float(s) for s in sums]))
    topic = read_topic_files(spark, f"{folder}/ledger_topic.parquet").dropDuplicates(["topic", "partition", "offset"])
    part = F.pmod(F.xxhash64("offset"), F.lit(3))
    for i in range(3):  # the job is started anew for each part of the topic
        topic.where(part == i).coalesce(1).write.mode("append").parquet(str(tmp_path / "spool"))
        job = LateDaysStream(spark, str(tmp_path / "spool"), str(tmp_path / "sums"), str(tmp_path / "checkpoint"))
        job.run_until_drained()
    assert_same_rows(job.result().collect(), expected)


def plain_pairs(lines: set[tuple[str, str]]) -> list[tuple]:
    baskets = defaultdict(set)
    for document, item in lines:
        baskets[document].add(item)
    alone = Counter(i for items in baskets.values() for i in items)
    both = Counter(p for items in baskets.values() for p in combinations(sorted(items), 2))
    return [(a, b, n, alone[a], alone[b], n * len(baskets) / (alone[a] * alone[b])) for (a, b), n in both.items()]


def test_large_invoices_are_split(spark):
    lines = {("big", f"i{n}") for n in range(40)} | {("small", "i1"), ("small", "i2"), ("é", "i2")}
    frame = spark.createDataFrame(list(lines) * 2, "document_no string, item_no string")
    assert_same_rows(item_pairs(frame, part=7).collect(), plain_pairs(lines))


def test_retention_of_nobody(spark):
    assert retention(spark.createDataFrame([], "who string, month date"), "who").count() == 0
