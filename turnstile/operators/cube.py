"""The turnover cube: roll-up on ingest, merge of partial roll-ups, day-partitioned storage.

The cube groups events by their exact time and all 18 dimensions (time is not
truncated), keeping three additive sums and an event count. Because every
metric is additive, partial roll-ups made per batch or per file merge into the
same cube by summing again, counts included.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from turnstile.functions.rules import utc_date, utc_instant
from turnstile.functions.schemas import CUBE_COLUMNS, CUBE_KEY, CUBE_SCHEMA
from turnstile.sources.folders import exists, write_once

METRIC_SOURCES = {
    "total_sales_turnover": "sales_turnover",
    "total_purchase_turnover": "purchase_turnover",
    "total_quantity": "quantity",
}

# Rows per output file; large days are split into several files.
MAX_RECORDS_PER_FILE = 5_000_000


def reject_untimed(events: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Drop events without a usable time; an optional observation counts what was rejected."""
    if observation is not None:
        events = events.observe(
            observation,
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("__time").isNull()).alias("rejected"),
        )
    return events.where(F.col("__time").isNotNull())


def rollup(events: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Roll enriched events up on (__time, 18 dimensions); NULL groups with NULL.

    Sums skip NULLs and are NULL when all inputs are; `transaction_count` counts
    events. Spark aggregates partially before the shuffle.
    """
    timed = reject_untimed(events, observation)
    aggs = [F.sum(src).alias(dst) for dst, src in METRIC_SOURCES.items()]
    aggs.append(F.count(F.lit(1)).alias("transaction_count"))
    return with_day(timed.groupBy(*CUBE_KEY).agg(*aggs))


def with_day(cube: DataFrame) -> DataFrame:
    """Add the UTC `day` storage column and order columns as the cube declares."""
    return cube.withColumn("day", utc_date(F.col("__time"))).select(*CUBE_COLUMNS)


def merge_rollups(parts: DataFrame) -> DataFrame:
    """Merge partial roll-ups: sums of sums, and sums of counts."""
    aggs = [F.sum(m).alias(m) for m in METRIC_SOURCES]
    aggs.append(F.sum("transaction_count").cast("long").alias("transaction_count"))
    return with_day(parts.groupBy(*CUBE_KEY).agg(*aggs))


def write_cube(cube: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Store the cube in day partitions.

    A rebalance on `day` lets adaptive execution gather each day into few files
    and split a day that is much larger than the rest across tasks, so neither
    tiny files nor one oversized task appear. With `dynamic`, an overwrite
    replaces only the days present in `cube`.
    """
    writer = (
        cube.select(*CUBE_COLUMNS)
        .hint("rebalance", "day")
        .write.mode(mode)
        .partitionBy("day")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """A stored cube, with `day` as the partition column (filters on it prune folders)."""
    return spark.read.schema(CUBE_SCHEMA).parquet(path).select(*CUBE_COLUMNS)


def day_range_filter(start: str, end: str):
    """Predicate on `day` that covers every instant in [start, end), for partition pruning."""
    return (F.col("day") >= utc_date(utc_instant(start))) & (F.col("day") <= utc_date(utc_instant(end) - F.expr("interval 1 microsecond")))


def time_range(cube: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with `__time` in [start, end) UTC; the derived day predicate prunes partitions."""
    return cube.where(day_range_filter(start, end)).where(
        (F.col("__time") >= utc_instant(start)) & (F.col("__time") < utc_instant(end))
    )


# --- stored cubes that grow and change --------------------------------------------------------
#
# Such a cube is a folder of parts. Each ingested batch is a part with the batch's number.
# Compaction and reindexing write parts with negative numbers, and then a new list of the days
# that these replace. The list takes effect as a whole, so readers see all days change at once.
# Replaced rows stay on disk, and readers that began earlier go on undisturbed.

PART = "part"
_REPLACED = "day date, current long, through long"


def write_part(rows: DataFrame, path: str, part: int) -> bool:
    """Store one batch's partial roll-up; a batch that is stored already stays as it is, so a replay counts once."""
    return write_once(rows.select(*CUBE_COLUMNS).hint("rebalance", "day"), f"{path}/parts/part={part}", ["day"])


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType(list(CUBE_SCHEMA.fields) + [StructField(PART, LongType(), True)])
    return spark.read.schema(schema).parquet(f"{path}/parts")


def _replaced_days(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """Version and rows of the newest list: on `day`, part `current` stands for all parts up to `through`."""
    if not exists(spark, f"{path}/replaced"):
        return 0, spark.createDataFrame([], _REPLACED)
    lists = spark.read.schema(f"{_REPLACED}, version long").parquet(f"{path}/replaced")
    newest = lists.agg(F.max("version")).first()[0]
    return newest, lists.where(F.col("version") == newest).drop("version")


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored cube that count, each with the part it lies in."""
    # One row per calendar day at most.
    replaced = F.broadcast(_replaced_days(spark, path)[1])
    later = F.col("through").isNull() | (F.col(PART) > F.col("through"))
    counts = F.when(F.col(PART) < 0, F.col(PART).eqNullSafe(F.col("current"))).otherwise(later)
    return _stored(spark, path).join(replaced, "day", "left").where(counts).select(*CUBE_COLUMNS, PART)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """A stored cube of partial roll-ups, merged on read: one row per key, sums of sums and counts."""
    return merge_rollups(read_parts(spark, path))


def newest_part(spark: SparkSession, path: str) -> int:
    """Number of the last stored batch, -1 without any."""
    return max(_stored(spark, path).agg(F.max(PART)).first()[0] or 0, -1)


def replace_days(spark: SparkSession, path: str, rows: DataFrame, days: DataFrame, through: int) -> None:
    """Put `rows` in place of all that the parts up to `through` hold for `days`; a day without rows becomes empty."""
    version, replaced = _replaced_days(spark, path)
    part = -time.time_ns()
    write_part(rows, path, part)
    now = days.select("day", F.lit(part).cast("long").alias("current"), F.lit(through).cast("long").alias("through"))
    listed = now.unionByName(replaced.join(days, "day", "left_anti")).coalesce(1)
    if not write_once(listed, f"{path}/replaced/version={version + 1}"):
        raise RuntimeError(f"another job replaced days of {path} at the same time; run this one again")


def compact(spark: SparkSession, path: str) -> list:
    """Merge each day that lies in several parts into one row per key; returns these days.

    Only such days are read, and running it again finds nothing to do. Batches
    that arrive meanwhile stay parts of their own.
    """
    through = newest_part(spark, path)
    rows = read_parts(spark, path).where(F.col(PART) <= through)
    several = rows.groupBy("day").agg(F.countDistinct(PART).alias("parts")).where("parts > 1")
    # One row per calendar day at most.
    days = sorted(r["day"] for r in several.select("day").collect())
    if days:
        merged = merge_rollups(rows.where(F.col("day").isin(*days)))
        replace_days(spark, path, merged, spark.createDataFrame([(d,) for d in days], "day date"), through)
    return days


def reindex(spark: SparkSession, path: str, fresh: DataFrame, start: str, end: str) -> None:
    """Rewrite the whole UTC days from `start` up to `end` from `fresh` rows, leaving other days untouched.

    Days of the interval that receive no rows become empty.
    """
    if start >= end:
        raise ValueError("the interval to rewrite is empty")
    first, behind = utc_date(utc_instant(start)), utc_date(utc_instant(end))
    days = spark.range(1).select(F.explode(F.sequence(first, F.date_sub(behind, 1))).alias("day"))
    replace_days(spark, path, time_range(fresh, start, end), days, newest_part(spark, path))
