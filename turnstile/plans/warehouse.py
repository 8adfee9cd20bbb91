"""Stored tables shared by the jobs over one set of source tables.

The enrichment job's outputs (dimension state, enriched events, the day-partitioned
cube) are written once per Spark application and source folder, under the
application's checkpoint directory (`spark.checkpoint.dir`), and then read back by
every serving query. Serving queries therefore scan the stored cube, prune its day
partitions, and never recompute the pipeline from the change topics.

A stored table is keyed by the source folder and the size and modification time
of its input files, so changed inputs give new tables.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.rules import utc_date
from turnstile.functions.schemas import EVENT_SCHEMA
from turnstile.session import checkpoint_root, scratch_dir, use_utc
from turnstile.operators import cube as cube_ops
from turnstile.operators.dimensions import DimensionTables, dimension_state
from turnstile.operators.envelope import decode_ledger
from turnstile.operators.turnover import enrich, ledger_transactions
from turnstile.sources.folders import signature
from turnstile.sources.topics import read_topic_files

_LOCK = threading.RLock()
_REGISTRY: dict[tuple, "Warehouse"] = {}


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def _signature(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    parts = [folder.rstrip("/"), *(signature(spark, table_path(folder, t)) for t in tables)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class Warehouse:
    """Lazily materialized tables derived from one folder of source tables."""

    SOURCES = ("ledger_topic", "master_topics")

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark = spark
        self.folder = folder
        self.root = root
        self._dims: DimensionTables | None = None
        self._events_path: str | None = None
        self._cube_path: str | None = None
        self._dated_df: DataFrame | None = None
        self._events_df: DataFrame | None = None
        self._cube_df: DataFrame | None = None
        self.cube_metrics: dict = {}

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Warehouse":
        key = (spark.sparkContext.applicationId, _signature(spark, folder, cls.SOURCES))
        with _LOCK:
            wh = _REGISTRY.get(key)
            if wh is None:
                root = f"{checkpoint_root(spark)}/turnstile/warehouse-{key[1]}"
                wh = _REGISTRY[key] = cls(spark, folder, root)
            return wh

    # sources
    def ledger_topic(self) -> DataFrame:
        return read_topic_files(self.spark, table_path(self.folder, "ledger_topic"))

    def master_topics(self) -> DataFrame:
        return read_topic_files(self.spark, table_path(self.folder, "master_topics"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    # derived
    def decoded_ledger(self) -> DataFrame:
        return decode_ledger(self.ledger_topic())

    def transactions(self) -> DataFrame:
        return ledger_transactions(self.decoded_ledger(), keep=("topic", "partition", "offset"))

    def dated_transactions(self) -> DataFrame:
        """Transactions with their message's time and its UTC day, decoded and written once, as point-in-time labels read them often."""
        with _LOCK:
            if self._dated_df is None:
                path = f"{self.root}/dated-transactions"
                dated = ledger_transactions(self.decoded_ledger(), keep=("message_time",)).withColumn("day", utc_date(F.col("message_time")))
                dated.write.mode("overwrite").parquet(path)
                self._dated_df = self.spark.read.schema(dated.schema).parquet(path)
            return self._dated_df

    def dimensions(self) -> DimensionTables:
        """Dimension state, checkpointed once and measured for broadcast decisions."""
        with _LOCK:
            if self._dims is None:
                self._dims = DimensionTables.build(self.spark, dimension_state(self.master_topics()))
            return self._dims

    def events(self) -> DataFrame:
        """Enriched turnover events, written once and read back."""
        with _LOCK:
            if self._events_df is None:
                path = f"{self.root}/events"
                enriched = enrich(ledger_transactions(self.decoded_ledger()), self.dimensions())
                enriched.write.mode("overwrite").parquet(path)
                self._events_path = path
                self._events_df = self.spark.read.schema(EVENT_SCHEMA).parquet(path)
            return self._events_df

    def cube(self) -> DataFrame:
        """The rolled-up cube, stored by day and read back with partition pruning.

        The same DataFrame is handed to every query, so the day folders are
        listed once per application rather than once per query.
        """
        with _LOCK:
            if self._cube_df is None:
                path = f"{self.root}/cube"
                obs = Observation("cube_ingest")
                cube_ops.write_cube(cube_ops.rollup(self.events(), obs), path)
                self.cube_metrics = dict(obs.get)
                self._cube_path = path
                self._cube_df = cube_ops.read_cube(self.spark, path)
            return self._cube_df


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    use_utc(spark)
    return Warehouse.of(spark, folder)


