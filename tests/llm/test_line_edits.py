"""The bit-parallel edit distance against Spark's own, on made-up lines with empty ones and characters of several bytes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from turnstile.llm.line_dedup import within_edits


def test_within_edits_equals_levenshtein(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("abé😀", k=draw.randrange(9))) for _ in range(1500)]
    pairs = [*zip(texts, texts[1:]), *((t, t[:i] + "a" + t[i + 1 :]) for i, t in enumerate(texts[:9])), ("", ""), ("", "ab")]
    rows = spark.createDataFrame(pairs, "a string, b string")
    checks = [(within_edits(F.col("a"), F.col("b"), k) != (F.levenshtein("a", "b") <= k)).cast("int") for k in (1, 2, 4)]
    assert tuple(rows.select(*[F.sum(c) for c in checks]).first()) == (0, 0, 0)
