"""Quality rules: counts against plain Python, exact binomial chances, and the guarantee on texts made up here."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from turnstile.llm.quality_rules import binomial_cdf, judge_documents, measure_texts
from turnstile.llm.queries import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


ODD_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "a b c",
    "a b c a b c",
    "a a a a",
    "a b c d a b c d x b c d",
    "x\n\nx\n \n x\nx",
    "\x0b\x0c\ra\x85b\xa0c   é# 😀|",
    "ab c d a bc d",
    "word " * 30000 + "end",
]


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("words", F.lit(1))
    found = {r[0]: tuple(r)[1:] for r in measure_texts(docs, ["doc_id"]).select("doc_id", *COUNTS).collect()}
    assert found == {i: counts(t) for i, t in enumerate(ODD_TEXTS)}


def test_binomial_chances(spark):
    cases = [(0, 10), (1, 300), (3, 300), (5, 500), (6, 500), (0, 0)]
    frame = spark.createDataFrame(cases, "k long, n long")
    for k, n, chance in frame.select("k", "n", binomial_cdf(frame.k, frame.n, 0.01)).collect():
        exact = sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert chance == (pytest.approx(exact) if k <= n * 0.01 else 1.0)


def test_cutoffs_spare_good_texts_and_small_strata(spark):
    """4,000 good texts without symbols in one language, 20 in another; then texts of symbols in both."""
    good = [(i, "xx" if i % 200 else "yy", f"plain text number {i} of this table") for i in range(4020)]
    bad = [(10_000, "xx", "## $$ && |a"), (10_001, "yy", "## $$ && |a"), (10_002, None, "## $$ && |a"), (10_003, "xx", None)]
    docs = spark.createDataFrame(good + bad, "doc_id long, lang string, text string")
    judged = judge_documents(docs, spark.createDataFrame([(i,) for i in range(4020)], "doc_id long"))
    rejected = {r.doc_id: r.rejected_by for r in judged.where(F.size("rejected_by") > 0).collect()}
    assert set(rejected) == {10_000} and "symbols" in rejected[10_000]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "xx", "# #")], "doc_id long, lang string, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert judge_documents(docs, none).select("rejected_by").collect() == [([],)]
    assert judge_documents(docs.limit(0), none).count() == 0


def test_verdicts_on_documents_with_nulls_and_repeated_rows(spark, odd):
    found = quality_verdicts(spark, odd).select("doc_id", *COUNTS, "base_failed").collect()
    expected = []
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        n = counts(text)
        expected.append((doc_id, *n, n[0] < 50 or 100 * n[4] > 50 * n[0]))
    assert sorted(map(tuple, found)) == sorted(expected)
