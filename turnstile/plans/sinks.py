"""Publishing jobs: the processed-events topic, and CSV export of a result."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans.core import monthly_category_turnover
from turnstile.plans.warehouse import scratch_dir, warehouse
from turnstile.sources.csv import read_csv_table, write_csv_table
from turnstile.sources.topics import read_topic_output, require_topic, write_topic_files
from turnstile.streaming.enrich_job import event_json

PROCESSED_TOPIC = "processed-turnover-events"

_PUBLISHED: dict[tuple, str] = {}
_LOCK = threading.RLock()


def publish_events(spark: SparkSession, folder: str, topic: str | None = PROCESSED_TOPIC) -> str:
    """Publish the enriched events to the file-backed processed-events topic once; returns its folder."""
    require_topic(topic, "processed_topic")
    wh = warehouse(spark, folder)
    key = (spark.sparkContext.applicationId, wh.root, topic)
    with _LOCK:
        if key not in _PUBLISHED:
            path = scratch_dir(spark, "processed-topic")
            write_topic_files(event_json(wh.events()), path, topic)
            _PUBLISHED[key] = path
        return _PUBLISHED[key]


def enriched_event_topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The processed-events topic: one unkeyed JSON message per enriched event."""
    path = publish_events(spark, folder)
    return read_topic_output(spark, path).select("key", F.col("value").cast("string").alias("value"))


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship monthly result written as CSV and read back with its declared schema."""
    result = monthly_category_turnover(spark, folder)
    path = scratch_dir(spark, "monthly-category-csv")
    write_csv_table(result, path)
    return read_csv_table(spark, path, result.schema)
