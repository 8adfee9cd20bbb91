"""Reading and writing change topics.

A topic is a DataFrame with the columns of Spark's Kafka source (`key`, `value`,
`topic`, `partition`, `offset`, `timestamp`, `timestampType`). In production it
comes from Kafka; offline, from Parquet files exported with those columns. All
operators downstream see the same columns, so they run unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.schemas import TOPIC_SCHEMA
from turnstile.sources.folders import write_once


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """A topic exported as Parquet files, read with the declared topic columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | list[str],
    starting_offsets: str = "earliest",
) -> DataFrame:
    """A whole Kafka topic as a bounded table, tolerating offsets lost to retention."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )


def require_topic(name: str | None, setting: str) -> str:
    """Fail before any work when a topic setting is missing or blank."""
    if name is None or not str(name).strip():
        raise ValueError(f"topic setting {setting!r} is not defined")
    return name


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append `value` (and `key` when present) to a Kafka topic; messages without a key are unkeyed."""
    require_topic(topic, "topic")
    cols = [c for c in ("key", "value") if c in df.columns]
    (
        df.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def write_topic_files(df: DataFrame, path: str, topic: str, batch_id: int | None = None) -> None:
    """Append messages to a file-backed topic.

    Each micro-batch goes to its own `batch_id=N` folder, which appears when it
    is complete and is never written again, so a batch that is replayed after a
    failure isn't duplicated.
    """
    require_topic(topic, "topic")
    out = df.select(
        (F.col("key") if "key" in df.columns else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
    if batch_id is None:
        out.write.mode("append").parquet(path)
    else:
        write_once(out, f"{path}/batch_id={batch_id}")


def read_topic_output(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by `write_topic_files`, across all batches."""
    return spark.read.parquet(path).select("key", "value", "topic")
