"""Dimension labels as they were at the end of a given day (point-in-time lookups).

A streaming job enriches each batch with the dimensions current when the batch
runs. To recompute that for many batches at once, every master message becomes
visible from the UTC day of its timestamp, and each lookup (dimension, key, day)
takes the latest-message rule over the messages visible by then.

The work is per key and per topic partition: messages are first reduced to
one best message per visibility day, a running `max_by` over those days gives
a step function, and each lookup picks the last step at or before its day.
Lookups are de-duplicated to (dimension, key, day) before touching the steps,
so a key on many facts costs one row per day, never one row per fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.functions.rules import clean_label, utc_date
from turnstile.operators.dimensions import _MESSAGE_FIELDS, LABEL_SLOTS, DIMENSION_SPECS, tag_master_messages

_KEY = ["dimension", "key", "partition"]


def state_steps(masters: DataFrame) -> DataFrame:
    """Per (dimension, key, partition, day): the highest-offset message visible by the end of that day."""
    tagged = tag_master_messages(masters).withColumn("visible", utc_date(F.col("timestamp")))
    daily = tagged.groupBy(*_KEY, "visible").agg(
        F.max_by(F.struct(*_MESSAGE_FIELDS), F.col("offset")).alias("m")
    )
    running = Window.partitionBy(*_KEY).orderBy("visible").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(*_KEY, "visible", F.max_by(F.col("m"), F.col("m.offset")).over(running).alias("best"))


def resolve(steps: DataFrame, lookups: DataFrame) -> DataFrame:
    """Raw latest image of each (dimension, key, day) lookup; lookups with nothing visible yet give no row."""
    wanted = lookups.select("dimension", "key", "day").where(F.col("key").isNotNull()).distinct()
    parts = steps.select(*_KEY).distinct()
    probes = wanted.join(parts, ["dimension", "key"]).select(
        *_KEY, F.col("day").alias("t"), F.lit(None).cast(steps.schema["best"].dataType).alias("best"), F.lit(1).alias("kind")
    )
    marks = steps.select(*_KEY, F.col("visible").alias("t"), "best", F.lit(0).alias("kind"))
    w = Window.partitionBy(*_KEY).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = marks.unionByName(probes).withColumn("cur", F.last("best", ignorenulls=True).over(w))
    found = filled.where((F.col("kind") == 1) & F.col("cur").isNotNull()).select(
        "dimension", "key", "partition", F.col("t").alias("day"), "cur"
    )
    chosen = found.groupBy("dimension", "key", "day").agg(
        F.max_by(F.col("cur"), F.struct(F.col("cur.timestamp"), F.col("partition"))).alias("m")
    )
    return chosen.select("dimension", "key", "day", *[F.col(f"m.raw_{i + 1}").alias(f"raw_{i + 1}") for i in range(LABEL_SLOTS)])


def conformed_as_of(resolved: DataFrame) -> DataFrame:
    labels = []
    for i in range(LABEL_SLOTS):
        used = [s.name for s in DIMENSION_SPECS if len(s.label_fields) > i]
        labels.append(F.when(F.col("dimension").isin(*used), clean_label(F.col(f"raw_{i + 1}"))).alias(f"label_{i + 1}"))
    return resolved.select("dimension", "key", "day", *labels)


def lookup_rows(facts: DataFrame, dimension: str, key: Column) -> DataFrame:
    return facts.select(F.lit(dimension).alias("dimension"), key.alias("key"), F.col("day"))
