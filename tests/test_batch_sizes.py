"""What one run or batch costs: it follows the new messages, not fixed numbers of partitions or all that is stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from turnstile.functions.schemas import LEDGER_ROW, TOPIC_SCHEMA
from turnstile.operators.dimensions import DimensionTables, conform_state, dimension_state
from turnstile.operators.envelope import parse_envelope
from turnstile.operators.turnover import event_projection


def test_cached_dimensions_lie_in_one_partition_per_core(spark):
    labels = [F.lit("x").alias(f"label_{i}") for i in (1, 2, 3)]
    state = spark.range(100).repartition(50, "id").select(F.lit("item").alias("dimension"), F.col("id").cast("string").alias("key"), *labels)
    dims = DimensionTables.build(spark, state, materialize="cache")
    try:
        assert dims.state.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert dims.sizes["item"][0] == dims.table("item").count() == 100
    finally:
        dims.state.unpersist()


def test_filters_on_masters_do_not_parse_messages_again(spark):
    state = dimension_state(spark.createDataFrame([], TOPIC_SCHEMA))
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not [line for line in plan.split("\n") if "Filter" in line and "from_json" in line]


def test_one_pass_parses_and_checks_a_message(spark):
    """The messages are made up, some of them broken on purpose."""
    good = b'{"payload":{"op":"c","after":{"Item No_":"I1","Entry No_":"no number"}}}'
    values = [good, good + b" ", good + b"x", good + b"," + good, good[:-1], b"\xff" + good, b"", b"[]", None]
    rows = spark.createDataFrame([(i, v and bytearray(v)) for i, v in enumerate(values)], "id long, value binary")
    payload = parse_envelope(F.col("value"), LEDGER_ROW)["payload"]
    parsed = rows.select("id", payload["op"].alias("op"), payload["after"]["Item No_"].alias("item"))
    assert {tuple(r) for r in parsed.where("op is not null").collect()} == {(0, "c", "I1"), (1, "c", "I1")}
    whole = rows.select(parse_envelope(F.col("value"), LEDGER_ROW).alias("envelope"))
    assert whole._jdf.queryExecution().optimizedPlan().expressions().toString().count("from_json(") == 1


def test_a_batch_reuses_the_columns_of_the_one_before(spark, monkeypatch):
    masters = spark.createDataFrame([], "dimension string, key string, raw_1 string, raw_2 string, raw_3 string, last_partition int, last_offset long, op string")
    conform_state(masters)
    made = []
    monkeypatch.setattr("turnstile.operators.dimensions.clean_label", made.append)
    conform_state(masters)
    assert made == [] and event_projection() is event_projection()
