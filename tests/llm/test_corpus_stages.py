"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from corpus_pipeline import keep_known_languages
from turnstile.llm.decontamination import drop_contaminated


def test_texts_stay_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()] == [1]


def test_short_benchmark_items_drop_no_documents(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "yes, it is"), (2, f"so {item} it is")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string")
    assert [r["doc_id"] for r in drop_contaminated(docs, items).collect()] == [1]
