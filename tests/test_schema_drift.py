"""Fields and types of the topics, against a count in plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

import plain_ledger as plain
from turnstile.functions.schemas import TOPIC_SCHEMA
from turnstile.operators.drift import field_types

READ = {
    "Value_Entry": {
        "Posting Date": "bigint",
        "Document Type": "int",
        "Item No_": "string",
        "Source No_": "string",
        "Sales Amount (Actual)": "double",
        "Cost Amount (Actual)": "double",
        "Purchase Amount (Actual)": "double",
        "Item Ledger Entry Quantity": "double",
        "Salespers__Purch_ Code": "string",
        "Location Code": "string",
        "Document No_": "string",
    },
    "_Item": dict.fromkeys(["No_", "Description", "Item Category Code", "Product Group Code"], "string"),
    "Customer": dict.fromkeys(["No_", "Name", "City", "Country_Region Code"], "string"),
    "Vendor": dict.fromkeys(["No_", "Name"], "string"),
    "Salesperson_Purchaser": dict.fromkeys(["Code", "Name"], "string"),
    "Location": dict.fromkeys(["Code", "Name"], "string"),
    "Item_Category": dict.fromkeys(["Code", "Description"], "string"),
    "Product_Group": dict.fromkeys(["Code", "Description"], "string"),
}
KINDS = {str: "text", int: "whole", float: "decimal", bool: "boolean", dict: "object", list: "list", type(None): "null"}


def test_every_json_type(spark):
    """Made-up messages: all types, numbers at the edges, an exported copy, and messages without an image."""
    at = dt.datetime(2026, 1, 1)
    after = '{"a": 5, "b": 5.0, "c": 1e3, "d": "5", "e": true, "f": {"x": 1}, "g": [1], "h": null, "i": 123456789012345678901234567890, "j": -7}'
    values = ['{"payload": {"after": %s}}' % after, '{"payload": {"after": null, "before": {"Code": 1}}}', '{"payload": {}}', "no JSON", None]
    rows = [(None, v and v.encode(), "shop.Location" if i == 1 else "other", 0, i, at, 0) for i, v in enumerate(values)]
    found = field_types(spark.createDataFrame([*rows, rows[0]], TOPIC_SCHEMA)).collect()
    assert {(r.topic, r.field, r.json_type, r.read_as) for r in found} == {
        *[("other", f, k, None) for f, k in zip("abcdefghij", "whole decimal decimal text boolean object list null whole whole".split())],
        ("shop.Location", "Code", "whole", "string"),
        ("shop.Location", "Name", "missing", "string"),
    }
    assert {r.messages for r in found} == {1}
    assert field_types(spark.createDataFrame([], TOPIC_SCHEMA)).count() == 0
