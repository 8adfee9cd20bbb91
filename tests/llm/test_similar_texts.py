"""Groups of similar texts against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from turnstile.llm import jaccard_join
from turnstile.llm.jaccard_join import connecting_pairs, similar_documents


def plain_groups(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                least, other = sorted((group[a], group[b]))
                group = {k: least if v == other else v for k, v in group.items()}
    return group


def near_copies(draw: random.Random, number: int) -> list[tuple[int, str | None]]:
    """Copies of one text, each with up to five words of its own, so that many pairs are below the threshold."""
    words = [f"w{i}" for i in range(120)]
    rows: list[tuple[int, str | None]] = [(1000, None), (1001, ""), (1002, " "), (1003, "w1 w2"), (1004, "W1 w2")]
    for doc_id in range(number):
        own = list(words)
        for at in draw.sample(range(120), draw.randrange(1, 6)):
            own[at] = f"x{draw.randrange(10**6)}"
        rows.append((doc_id, " ".join(own)))
    return rows


def test_large_group_of_near_copies_equals_all_pairs(spark, monkeypatch):
    """Small blocks, so that the group is split over several."""
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 64)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    rows = near_copies(random.Random(5), 300)
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert found == plain_groups(rows, 4, 85)
    assert 1 < len(set(found.values())) < len(rows)


def test_few_pairs_connect_many_links():
    sets = [[1, 2, 3, 4, n] for n in range(5, 55)] + [[70], [70], [80]]
    pairs = connecting_pairs(sets, np.arange(len(sets)), 60)
    assert len(pairs) == 50 and [50, 51] in pairs.tolist()
    assert len(connecting_pairs(sets, np.zeros(len(sets), np.int64), 60)) == 0


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
