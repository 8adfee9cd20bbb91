"""Counts, per posting day, the events that arrive after the day was first stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.rules import utc_date
from turnstile.functions.schemas import TOPIC_SCHEMA
from turnstile.operators.envelope import decode_ledger
from turnstile.operators.turnover import ledger_transactions
from turnstile.sources.folders import write_once

SUMS = {"sales": "sales_turnover", "purchases": "purchase_turnover", "quantity": "quantity"}


def arrivals(messages: DataFrame) -> DataFrame:
    """Sums of the ledger's transactions by posting day and the day on which they arrived."""
    dated = ledger_transactions(decode_ledger(messages, dedupe=False), keep=("message_time",)).where(F.col("transaction_date").isNotNull())
    days = {"day": utc_date(F.col("transaction_date")), "arrived": utc_date(F.col("message_time"))}
    sums = [F.sum(c).alias(n) for n, c in SUMS.items()]
    return dated.groupBy(*[c.alias(n) for n, c in days.items()]).agg(F.count("*").alias("events"), *sums)


def late_days(by_arrival: DataFrame) -> DataFrame:
    """Per posting day what arrived at all, and what arrived after its first day of arrival."""
    first = by_arrival.groupBy("day").agg(F.min("arrived").alias("first_stored"))
    late = F.col("arrived") > F.col("first_stored")
    return by_arrival.join(first, "day").groupBy("day", "first_stored").agg(
        F.max("arrived").alias("last_changed"),
        F.sum("events").alias("events"),
        F.coalesce(F.sum(F.when(late, F.col("events"))), F.lit(0)).alias("late_events"),
        *[F.sum(F.when(late, F.col(n))).alias(f"late_{n}") for n in SUMS],
    )


@dataclass
class LateDaysStream:
    """Keeps the sums of `arrivals` as the state of a stream.

    Sums don't depend on the order of messages, so which day came first is decided on
    reading, when everything that has arrived counts. Each batch stores the sums that
    it changed as a folder of its own; after a restart the state goes on from the
    checkpoint, and a batch that was stored already stays as it is.
    """

    spark: SparkSession
    source_path: str
    output_path: str
    checkpoint: str
    files_per_trigger: int = 1

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{self.output_path}/batch_id={batch_id}")

    def run_until_drained(self) -> None:
        """Process all segments that are there now, and return."""
        source = self.spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.source_path)
        writer = arrivals(source).writeStream.outputMode("update").foreachBatch(self._store)
        query = writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    def result(self) -> DataFrame:
        """The late events of every posting day so far."""
        stored = self.spark.read.parquet(self.output_path)
        columns = ["events", *SUMS]
        newest = stored.groupBy("day", "arrived").agg(F.max_by(F.struct(*columns), "batch_id").alias("s"))
        return late_days(newest.select("day", "arrived", "s.*"))
