"""The submitted application: settings, exit codes, and topics that hold a batch twice."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from turnstile.operators.analytics import role_filtered, sales
from turnstile.plans import core


def test_no_access_rules_show_nothing(spark, sf0001):
    rules = spark.createDataFrame([], "role_name string, dimension string, allowed_value string, group_key string")
    shown = role_filtered(core.turnover_cube(spark, sf0001), rules, ["transaction_type"], {"sales": sales()}, [])
    assert shown.columns == ["role_name", "transaction_type", "sales"] and shown.count() == 0
