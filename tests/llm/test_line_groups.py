"""Repeated lines against a comparison of all pairs, on lines made up for the tests."""

from __future__ import annotations

import random

from turnstile.llm import line_dedup
from turnstile.llm.line_dedup import drop_repeated_lines, repeated_lines

DOCS = "doc_id long, text string"


def distance(a: list[str] | str, b: list[str] | str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_equal_all_pairs(spark):
    draw = random.Random(3)
    bases = ["".join(draw.choices("abcdefgh ", k=draw.randrange(32, 60))) for _ in range(12)]
    bases += [" ".join(f"w{draw.randrange(500)}" for _ in range(draw.randrange(45, 70))) for _ in range(6)]
    lines = []
    for _ in range(150):
        long = len(base := draw.choice(bases)) > 100
        parts = base.split(" ") if long else list(base)
        for _ in range(draw.randrange(8 if long else 5)):
            at = draw.randrange(len(parts))
            parts[at : at + draw.randrange(2)] = ["x"] * draw.randrange(2)
        lines.append((" " if long else "").join(parts))

    def near(a: str, b: str) -> bool:
        x, y = a.split(" "), b.split(" ")
        if a == b or min(len(a), len(b)) >= 32 and max(len(x), len(y)) < 42 and distance(a, b) <= 2:
            return True
        return min(len(x), len(y)) >= 40 and distance(x, y) <= min(len(x), len(y)) // 10

    expected = {i for i, line in enumerate(lines) if line and any(near(line, other) for other in lines[:i])}
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOCS)).collect()
    assert {r["doc_id"] for r in found} == expected


def test_lines_with_a_common_end_are_not_all_paired(spark, monkeypatch):
    """500 lines share their last third, and only one of them is like another."""
    draw = random.Random(4)
    lines = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=60)) + "the same thirty characters end" for _ in range(500)]
    lines.append("x" + lines[7][1:])
    pairs, compared = [], line_dedup._compared
    monkeypatch.setattr(line_dedup, "_compared", lambda docs, found, *columns: pairs.append(found.count()) or compared(docs, found, *columns))
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOCS)).collect()
    assert [r["doc_id"] for r in found] == [500]
    assert sum(pairs) < 10


def test_long_lines_that_repeat_a_word(spark):
    """Such lines have few distinct runs of words."""
    lines = [" ".join(["so"] * 50), " ".join(["so"] * 25 + ["on"] + ["so"] * 24), " ".join(["no"] * 50)]
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOCS)).collect()
    assert [r["doc_id"] for r in found] == [1]


def test_short_repeated_lines_stay(spark):
    long = "This sentence is as long as the notes that many pages carry at their end."
    rows = [(1, f"if x:\n        return 1\n{long}"), (2, f"if y:\n        return 1\n{long}"), (3, long)]
    left = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert left == {1: rows[0][1], 2: "if y:\n        return 1"}


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_long_lines_with_a_common_passage_are_not_all_paired(spark, monkeypatch):
    """300 lines, made up for the test, end in the same 60 words, and only one of them is like another."""
    draw = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    lines = [" ".join([f"w{draw.randrange(5000)}" for _ in range(12)] + passage) for _ in range(300)]
    lines.append("new " + lines[7])
    pairs, compared = [], line_dedup._compared
    monkeypatch.setattr(line_dedup, "_compared", lambda texts, found, *columns: pairs.append(found.count()) or compared(texts, found, *columns))
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOCS)).collect()
    assert [r["doc_id"] for r in found] == [300]
    assert sum(pairs) < 1000
