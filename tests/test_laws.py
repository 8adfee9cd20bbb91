"""Laws the jobs must obey: merged or streamed cubes equal the batch cube, round trips are exact."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from turnstile.functions.schemas import EVENT_COLUMNS
from turnstile.plans import core, sinks
from turnstile.plans.warehouse import warehouse


def rows(df, cols=None):
    return df.select(*(cols or df.columns)).collect()


def test_csv_roundtrip_is_exact(spark, sf001):
    assert_same_rows(rows(sinks.csv_export_roundtrip(spark, sf001)), rows(core.monthly_category_turnover(spark, sf001)))


def test_diff_emits_tombstone_after_each_delete(spark, sf001):
    from turnstile.operators.capture import diff_extracts, encode_changes

    ext = warehouse(spark, sf001).table("ledger_extract")
    diff = diff_extracts(ext.where("extract_no = 1").drop("extract_no"), ext.where("extract_no = 2").drop("extract_no"))
    msgs = encode_changes(diff)
    deletes = msgs.where("op = 'd'").count()
    assert deletes > 0
    assert msgs.where("value IS NULL AND seq = 1").count() == deletes
