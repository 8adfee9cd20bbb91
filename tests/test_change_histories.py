"""Hand-built change histories: deletes, updates, tombstones, row order, OTHER keys, product groups.

All topic rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from turnstile.functions.schemas import TOPIC_PREFIX, TOPIC_SCHEMA
from turnstile.operators.dimensions import DimensionTables, dimension_state
from turnstile.operators.envelope import decode_ledger
from turnstile.operators.turnover import enrich, ledger_transactions
from turnstile.operators import cube as cube_ops

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def msg(topic, offset, op, before=None, after=None, key=None, raw=None, tombstone=False):
    value = None if tombstone else (raw if raw is not None else json.dumps({"schema": {}, "payload": {"before": before, "after": after, "op": op}}))
    return (
        json.dumps({"payload": key}).encode() if key else b"{}",
        None if value is None else value.encode(),
        TOPIC_PREFIX + topic,
        0,
        offset,
        T0 + dt.timedelta(seconds=offset),
        0,
    )


def topic_df(spark, rows, shuffle=False):
    rows = list(rows)
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def location_history():
    a = {"Code": "L1", "Name": "North"}
    b = {"Code": "L1", "Name": "North Hub"}
    c = {"Code": "L2", "Name": "South"}
    return [
        msg("Location", 1, "c", after=a),
        msg("Location", 2, "u", before=a, after=b),
        msg("Location", 3, "c", after=c),
        msg("Location", 4, "d", before=c),
        msg("Location", 5, None, tombstone=True),
    ]


def test_update_wins_and_delete_keeps_last_labels(spark):
    state = dimension_state(topic_df(spark, location_history())).where("dimension = 'location'")
    got = {r.key: (r.label_1, r.deleted) for r in state.collect()}
    assert got == {"L1": ("North Hub", False), "L2": ("South", True)}


def test_live_keys_drop_deleted(spark):
    state = dimension_state(topic_df(spark, location_history()), live_only=True)
    assert [r.key for r in state.collect()] == ["L1"]


def test_latest_does_not_depend_on_row_order(spark):
    rows = location_history() * 3  # exported copies at the same offsets
    a = dimension_state(topic_df(spark, rows)).collect()
    b = dimension_state(topic_df(spark, rows, shuffle=True)).collect()
    assert sorted(a) == sorted(b)


def test_product_groups_keyed_by_code_alone(spark):
    rows = [
        msg("Product_Group", 1, "r", after={"Item Category Code": "C1", "Code": "G", "Description": "first"}),
        msg("Product_Group", 2, "r", after={"Item Category Code": "C2", "Code": "G", "Description": "second"}),
    ]
    state = dimension_state(topic_df(spark, rows)).collect()
    assert [(r.key, r.label_1) for r in state] == [("G", "second")]


def ledger_row(entry, doc_type, amount, source="C1"):
    return {
        "Entry No_": entry,
        "Posting Date": 1_767_225_600_000,
        "Document Type": doc_type,
        "Item No_": "I1",
        "Source No_": source,
        "Sales Amount (Actual)": amount,
        "Cost Amount (Actual)": None,
        "Purchase Amount (Actual)": None,
        "Item Ledger Entry Quantity": -1.0,
        "Salespers__Purch_ Code": "SP",
        "Location Code": "L1",
        "Document No_": "D1",
    }


def ledger_history():
    sale = ledger_row(1, 2, 100.0)
    updated = ledger_row(1, 2, 120.0)
    other = ledger_row(2, 2, 100.0)
    return [
        msg("Value_Entry", 1, "c", after=sale, key={"Entry No_": 1}),
        msg("Value_Entry", 2, "u", before=sale, after=updated, key={"Entry No_": 1}),
        msg("Value_Entry", 3, "c", after=other, key={"Entry No_": 2}),
        msg("Value_Entry", 4, "d", before=other, key={"Entry No_": 2}),
        msg("Value_Entry", 5, None, tombstone=True, key={"Entry No_": 2}),
        msg("Value_Entry", 6, None, raw='{"schema": {}, "payload": {"after": {"Entry No_"', key={"Entry No_": 3}),
    ]


def test_updates_and_deletes_add_up_as_new_facts(spark):
    dims = DimensionTables.build(spark, dimension_state(topic_df(spark, location_history())))
    events = enrich(ledger_transactions(decode_ledger(topic_df(spark, ledger_history()))), dims)
    sales = events.where("transaction_type = 'SALE'").agg(F.sum("sales_turnover"), F.count("*")).first()
    assert tuple(sales) == (420.0, 4)
    others = events.where("transaction_type = 'OTHER'").collect()
    assert len(others) == 2 and all(r["__time"] is None for r in others)
    cube = cube_ops.rollup(events)
    assert cube.agg(F.sum("transaction_count")).first()[0] == 4


def test_other_matches_only_a_master_keyed_other(spark):
    masters = location_history() + [msg("Customer", 10, "r", after={"No_": "OTHER", "Name": "Catch-all"})]
    dims = DimensionTables.build(spark, dimension_state(topic_df(spark, masters)))
    purchase = ledger_row(9, 6, 0.0, source="V1")
    events = enrich(ledger_transactions(decode_ledger(topic_df(spark, [msg("Value_Entry", 1, "c", after=purchase)]))), dims)
    r = events.first()
    assert (r.customer_no, r.customer_name, r.vendor_no, r.vendor_name) == ("OTHER", "Catch-all", "V1", "UNKNOWN")
