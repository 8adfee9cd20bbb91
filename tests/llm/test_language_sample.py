"""Which texts the language network learns from, on rows made up for the tests."""

from __future__ import annotations

from turnstile.llm import language_id


def test_repeated_texts_are_learnt_once(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda texts, labels: sorted(texts))
    rows = [("the same", "en")] * 50 + [("another", "en"), ("noch einer", "de")]
    assert language_id.fit(spark.createDataFrame(rows, "text string, lang string")) == [b"another", b"noch einer", b"the same"]


def test_all_languages_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda texts, labels: labels)
    rows = [("text", f"l{i}") for i in range(210)]
    assert len(set(language_id.fit(spark.createDataFrame(rows, "text string, lang string")))) == 210
