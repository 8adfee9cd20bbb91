"""The corrected cube kept between runs: new messages rewrite only the days whose events they change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.rules import utc_date
from turnstile.functions.schemas import CUBE_COLUMNS, CUBE_SCHEMA, EVENT_COLUMNS
from turnstile.operators import cube as cube_ops
from turnstile.operators.dimensions import DimensionStateStore, DimensionTables
from turnstile.operators.ledger import current_entries, latest_per_partition
from turnstile.operators.replica import LedgerReplica
from turnstile.operators.turnover import enrich, ledger_transactions
from turnstile.sources.folders import exists, write_once

_DAYS = "day date, events struct<number: long, one: decimal(30,0), two: decimal(30,0)>, refreshed_in date"


def event_digests(events: DataFrame) -> DataFrame:
    """One row per day (day, events) that tells whether the day's events are the same as before, in any order.

    `events` has their number and two sums of row hashes, so repeated rows count.
    Hashes skip nulls, so which columns are null is hashed as well.
    """
    row = [F.col(c) for c in EVENT_COLUMNS] + [F.col(c).isNull() for c in EVENT_COLUMNS]
    one, two = (F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)")) for seed in (1, 2))
    digest = F.struct(F.count("*").alias("number"), one.alias("one"), two.alias("two"))
    return cube_ops.reject_untimed(events).groupBy(utc_date(F.col("__time")).alias("day")).agg(digest.alias("events"))


class CorrectedCube:
    """A stored cube of the ledger's current entries with current labels.

    Beside the cube lie the ledger's and the dimensions' latest messages, and a
    digest of the events behind each day. A run merges its messages, compares the
    digests and rolls up only the days that differ: those of late postings,
    corrections and deletes, and those with an entry whose labels changed. If a run
    fails on the way, running it again completes it. One run at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.ledger = LedgerReplica(spark, f"{path}/ledger")
        self.labels = DimensionStateStore(spark, f"{path}/dimensions")

    def _days(self) -> tuple[int, DataFrame]:
        """Version and rows of the newest list of days; only days with events are in it."""
        if not exists(self.spark, f"{self.path}/days"):
            return 0, self.spark.createDataFrame([], _DAYS)
        lists = self.spark.read.schema(f"{_DAYS}, version long").parquet(f"{self.path}/days")
        newest = lists.agg(F.max("version")).first()[0]
        return newest, lists.where(F.col("version") == newest).drop("version")

    def refresh(self, entries: DataFrame, masters: DataFrame, run: date) -> list[date]:
        """Merge ledger messages (see `entry_messages`) and master messages; returns the days written anew.

        `run` becomes the `refreshed_in` of these days. Messages that are known already change nothing.
        """
        self.ledger.merge(entries)
        self.labels.merge(masters)
        current = self.ledger.entries()
        if current is None:
            current = current_entries(latest_per_partition(entries))
        events = enrich(ledger_transactions(current), DimensionTables.build(self.spark, self.labels.dimension_state()))
        version, known = self._days()
        before = known.select("day", F.col("events").alias("before"), "refreshed_in")
        same = F.col("events").eqNullSafe(F.col("before"))
        # From here on there is at most one row per calendar day.
        days = event_digests(events).join(before, "day", "full").withColumn("same", same).checkpoint()
        changed = sorted(r["day"] for r in days.where("not same").select("day").collect())
        if changed:
            fresh = cube_ops.rollup(events.where(utc_date(F.col("__time")).isin(changed)))
            cube_ops.replace_days(self.spark, f"{self.path}/cube", fresh, days.where("not same").select("day"), 0)
            listed = days.where("events is not null").select("day", "events", F.when(F.col("same"), F.col("refreshed_in")).otherwise(F.lit(run)).alias("refreshed_in"))
            if not write_once(listed.coalesce(1), f"{self.path}/days/version={version + 1}"):
                raise RuntimeError(f"another run refreshed {self.path} at the same time; run this one again")
        return changed

    def read(self) -> DataFrame:
        """The cube's rows, each with the run that last changed its day."""
        version, days = self._days()
        rows = cube_ops.read_parts(self.spark, f"{self.path}/cube") if version else self.spark.createDataFrame([], CUBE_SCHEMA)
        return rows.join(F.broadcast(days.select("day", "refreshed_in")), "day").select(*CUBE_COLUMNS, "refreshed_in")
