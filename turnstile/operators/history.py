"""Successive versions of dimension labels, each with the time range in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.dimensions import LABEL_SLOTS, conform_state, tag_master_messages

LABELS = [f"label_{i + 1}" for i in range(LABEL_SLOTS)]


def label_history(masters: DataFrame) -> DataFrame:
    """One row for each unbroken run of equal labels of a master key.

    A key's messages follow each other by the time at which they took effect, then
    partition, then offset. A message takes effect no earlier than those before it in
    its partition. A return to earlier labels starts a new version; changes of other
    fields don't. Exported copies of a message count once.
    """
    tagged = tag_master_messages(masters).dropDuplicates(["dimension", "partition", "offset"])
    # The labels are cleaned as for the joins; the key carries the time along.
    columns = {"last_partition": F.col("partition"), "last_offset": F.col("offset")}
    labels = conform_state(tagged.withColumns(columns).withColumn("key", F.struct("key", "timestamp")))
    changes = labels.select("dimension", "key.key", "key.timestamp", F.col("last_partition").alias("partition"), F.col("last_offset").alias("offset"), F.struct(*LABELS).alias("labels"))
    so_far = Window.partitionBy("dimension", "key", "partition").orderBy("offset")
    effective = changes.withColumn("effective", F.max("timestamp").over(so_far))
    order = Window.partitionBy("dimension", "key").orderBy("effective", "partition", "offset")
    first = F.row_number().over(order) == 1
    starts = effective.withColumn("starts", first | ~F.col("labels").eqNullSafe(F.lag("labels").over(order))).where("starts")
    return starts.select(
        "dimension",
        "key",
        F.row_number().over(order).cast("long").alias("version"),
        "labels.*",
        F.col("effective").alias("valid_from"),
        F.lead("effective").over(order).alias("valid_to"),
    )
