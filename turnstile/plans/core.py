"""Core jobs: decode the ledger, build the dimensions, enrich, roll up into the cube.

Every job takes a Spark session and the folder holding the source tables
(`ledger_topic.parquet`, `master_topics.parquet`, ...), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.analytics import events, period, purchases, sales, semantic_metrics
from turnstile.operators.dimensions import SPEC_BY_NAME, conformed_table
from turnstile.plans.warehouse import warehouse


def ledger_change_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Flat, typed ledger changes with operation and message identity, one row per message."""
    return warehouse(spark, folder).decoded_ledger()


def ledger_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One signed turnover transaction per ledger message, with routed parties."""
    return warehouse(spark, folder).transactions()


def _dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return conformed_table(warehouse(spark, folder).dimensions().state, SPEC_BY_NAME[name])


def item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Latest conformed item per item number."""
    return _dimension(spark, folder, "item")


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Latest conformed customer per customer number."""
    return _dimension(spark, folder, "customer")


def vendor_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Latest conformed vendor per vendor number."""
    return _dimension(spark, folder, "vendor")


def code_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest conformed name per code of the salesperson, location, category and group masters."""
    state = warehouse(spark, folder).dimensions().state
    return state.where(F.col("dimension").isin("salesperson", "location", "category", "group")).select(
        "dimension", F.col("key").alias("code"), F.col("label_1").alias("name")
    )


def turnover_batch_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ledger log as labelled turnover events (22 columns)."""
    return warehouse(spark, folder).events()


def turnover_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The rolled-up cube, stored partitioned by day."""
    return warehouse(spark, folder).cube()


def monthly_category_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and purchase turnover by item category: the flagship trend view."""
    cube = warehouse(spark, folder).cube()
    return semantic_metrics(
        cube,
        {"month": period("month"), "item_category_name": "item_category_name"},
        {"sales": sales(), "purchases": purchases(), "events": events()},
    )
