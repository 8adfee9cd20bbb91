"""Dimension state: the latest row per master key, conformed and ready to join.

All seven analytics dimensions come from one scan and one JSON parse of the
master topics. Each message is tagged with its dimension and key, then two
partial aggregations pick the latest message per key:

1. per (dimension, key, partition): the highest offset;
2. per (dimension, key): the later message timestamp, then the higher partition.

Both are `max_by` aggregations, so Spark combines map-side before shuffling and a
hot key never gathers its raw messages in one task. A delete's `before` image is
a message like any other, so a deleted key keeps its last labels unless the
caller asks for live keys only. Tombstones carry no image and are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.rules import clean_label
from turnstile.functions.schemas import TOPIC_PREFIX
from turnstile.operators.envelope import decode_masters


@dataclass(frozen=True)
class DimensionSpec:
    """One master table: its topic, key field, label fields and conformed column names."""

    name: str
    table: str
    key_field: str
    label_fields: tuple[str, ...]
    key_column: str
    label_columns: tuple[str, ...]


DIMENSION_SPECS: tuple[DimensionSpec, ...] = (
    DimensionSpec(
        "item",
        "Item",
        "No_",
        ("Description", "Item Category Code", "Product Group Code"),
        "dim_item_no",
        ("item_name", "item_category_code_from_item", "item_group_code_from_item"),
    ),
    DimensionSpec(
        "customer",
        "Customer",
        "No_",
        ("Name", "City", "Country_Region Code"),
        "dim_cust_no",
        ("customer_name", "customer_city", "customer_country"),
    ),
    DimensionSpec("vendor", "Vendor", "No_", ("Name",), "dim_vend_no", ("vendor_name",)),
    DimensionSpec("salesperson", "Salesperson_Purchaser", "Code", ("Name",), "dim_sp_code", ("salesperson_name",)),
    DimensionSpec("location", "Location", "Code", ("Name",), "dim_loc_code", ("location_name",)),
    DimensionSpec("category", "Item_Category", "Code", ("Description",), "dim_cat_code", ("item_category_name",)),
    # Product groups are keyed by their code alone, as the analytics joins them.
    DimensionSpec("group", "Product_Group", "Code", ("Description",), "dim_grp_code", ("item_group_name",)),
)

SPEC_BY_NAME = {s.name: s for s in DIMENSION_SPECS}
LABEL_SLOTS = 3


def _case(on: Column, branches: list[tuple[str, Column]]) -> Column:
    expr = None
    for value, result in branches:
        expr = F.when(on == F.lit(value), result) if expr is None else expr.when(on == F.lit(value), result)
    return expr


@cache
def _tagged_columns(specs: tuple[DimensionSpec, ...], prefix: str) -> tuple[Column, ...]:
    """A master message's dimension, key and raw labels. Made once, as streaming jobs need them for every batch."""
    dim = _case(F.col("topic"), [(prefix + s.table, F.lit(s.name)) for s in specs])
    key = _case(F.col("dimension"), [(s.name, F.col("image")[s.key_field]) for s in specs])
    raws = []
    for i in range(LABEL_SLOTS):
        branches = [(s.name, F.col("image")[s.label_fields[i]]) for s in specs if len(s.label_fields) > i]
        raws.append(_case(F.col("dimension"), branches).alias(f"raw_{i + 1}"))
    return dim.alias("dimension"), key.alias("key"), *raws


def tag_master_messages(
    masters: DataFrame, specs: tuple[DimensionSpec, ...] = DIMENSION_SPECS, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """One row per master message that belongs to an analytics dimension and has a key.

    Columns: dimension, key, raw_1..raw_3 (labels as stored), partition, offset,
    timestamp, op. Topic names must match exactly.
    """
    dim, key, *raws = _tagged_columns(specs, prefix)
    tagged = decode_masters(masters).select(dim, "*")
    return tagged.where(F.col("dimension").isNotNull()).select(
        "dimension",
        key,
        *raws,
        "partition",
        "offset",
        "timestamp",
        "op",
    ).where(F.col("key").isNotNull())


_MESSAGE_FIELDS = ["offset", "timestamp", "op", "raw_1", "raw_2", "raw_3"]


def latest_per_partition(tagged: DataFrame) -> DataFrame:
    """Step 1: the highest-offset message per (dimension, key, partition)."""
    return tagged.groupBy("dimension", "key", "partition").agg(
        F.max_by(F.struct(*_MESSAGE_FIELDS), F.col("offset")).alias("m")
    ).select("dimension", "key", "partition", *[F.col("m")[f].alias(f) for f in _MESSAGE_FIELDS])


def latest_across_partitions(per_partition: DataFrame) -> DataFrame:
    """Step 2: per (dimension, key), the later message timestamp, then the higher partition."""
    fields = ["partition"] + _MESSAGE_FIELDS
    return per_partition.groupBy("dimension", "key").agg(
        F.max_by(F.struct(*fields), F.struct("timestamp", "partition")).alias("m")
    ).select(
        "dimension",
        "key",
        F.col("m.raw_1").alias("raw_1"),
        F.col("m.raw_2").alias("raw_2"),
        F.col("m.raw_3").alias("raw_3"),
        F.col("m.partition").alias("last_partition"),
        F.col("m.offset").alias("last_offset"),
        F.col("m.timestamp").alias("last_time"),
        F.col("m.op").alias("op"),
    )


def latest_images(masters: DataFrame, specs: tuple[DimensionSpec, ...] = DIMENSION_SPECS) -> DataFrame:
    """Latest raw image per (dimension, key) over a master topic table."""
    return latest_across_partitions(latest_per_partition(tag_master_messages(masters, specs)))


@cache
def _clean_labels(specs: tuple[DimensionSpec, ...]) -> tuple[Column, ...]:
    labels = []
    for i in range(LABEL_SLOTS):
        used = [s.name for s in specs if len(s.label_fields) > i]
        labels.append(
            F.when(F.col("dimension").isin(*used), clean_label(F.col(f"raw_{i + 1}"))).alias(f"label_{i + 1}")
        )
    return tuple(labels)


def conform_state(latest: DataFrame, specs: tuple[DimensionSpec, ...] = DIMENSION_SPECS) -> DataFrame:
    """Clean the labels each dimension declares; unused label slots stay NULL."""
    return latest.select(
        "dimension",
        "key",
        *_clean_labels(specs),
        "last_partition",
        "last_offset",
        F.col("op").eqNullSafe("d").alias("deleted"),
    )


def dimension_state(masters: DataFrame, live_only: bool = False) -> DataFrame:
    """Conformed latest row per (dimension, key); with `live_only`, keys last deleted are left out."""
    state = conform_state(latest_images(masters))
    if live_only:
        state = state.where(~F.col("deleted")).drop("deleted")
    return state


def conformed_table(state: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One dimension in the join shape: its key column and its named labels."""
    cols = [F.col("key").alias(spec.key_column)] + [
        F.col(f"label_{i + 1}").alias(name) for i, name in enumerate(spec.label_columns)
    ]
    return state.where(F.col("dimension") == F.lit(spec.name)).select(*cols)


# --- broadcast decisions -----------------------------------------------------

DEFAULT_BROADCAST_ROWS = 5_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def _limit(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(f"spark.turnstile.broadcast.{name}", str(default)))


def measure_dimensions(state: DataFrame) -> dict[str, tuple[int, int]]:
    """Rows and payload bytes per dimension, measured with one small aggregate."""
    width = F.octet_length("key") + reduce(
        lambda a, b: a + b, [F.coalesce(F.octet_length(f"label_{i + 1}"), F.lit(0)) for i in range(LABEL_SLOTS)]
    )
    rows = state.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).collect()
    return {r["dimension"]: (int(r["n"]), int(r["b"] or 0)) for r in rows}


@dataclass
class DimensionTables:
    """Materialized dimension state plus, per dimension, whether it may be broadcast.

    A dimension is broadcast only when its measured size is within both limits
    (`spark.turnstile.broadcast.rows` / `.bytes`); a larger one is joined with a
    shuffle, where adaptive execution splits hot fact keys such as OTHER.
    """

    state: DataFrame
    sizes: dict[str, tuple[int, int]]
    max_rows: int = DEFAULT_BROADCAST_ROWS
    max_bytes: int = DEFAULT_BROADCAST_BYTES

    @classmethod
    def build(cls, spark: SparkSession, state: DataFrame, materialize: str = "checkpoint") -> "DimensionTables":
        """Materialize the state once and measure it.

        `checkpoint` writes it to the checkpoint folder and cuts its lineage;
        `cache` keeps it in executor memory (recomputed from the master topics
        if an executor is lost), for states rebuilt every micro-batch. Adaptive
        execution leaves a cached table in as many partitions as its last shuffle
        has, and every dimension reads them all, so they are gathered to one per core.
        """
        if materialize == "cache":
            materialized = state.coalesce(spark.sparkContext.defaultParallelism).cache()
        else:
            from turnstile.session import checkpoint_root

            checkpoint_root(spark)
            materialized = state.checkpoint(eager=True)
        return cls(
            materialized,
            measure_dimensions(materialized),
            _limit(spark, "rows", DEFAULT_BROADCAST_ROWS),
            _limit(spark, "bytes", DEFAULT_BROADCAST_BYTES),
        )

    def broadcastable(self, name: str) -> bool:
        n, b = self.sizes.get(name, (0, 0))
        return n <= self.max_rows and b <= self.max_bytes

    def table(self, name: str) -> DataFrame:
        return conformed_table(self.state, SPEC_BY_NAME[name])


# --- incremental state ----------------------------------------------------------------------

STATE_COLUMNS = ["dimension", "key", "partition"] + _MESSAGE_FIELDS


class DimensionStateStore:
    """Compacted dimension state kept between runs, merged with new master messages only.

    The state holds, per (dimension, key, topic partition), the latest message
    seen: the first step of the latest-message rule, so merging new messages
    into it gives exactly what a full reread would. Delete markers stay in the
    state, so an older message replayed later cannot revive a deleted key.
    Each merge writes a new version folder (`version=N`); readers take the
    highest complete version, and earlier versions are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def merge(self, new_masters: DataFrame) -> int:
        """Merge new master messages into the state; returns the new version number."""
        fresh = latest_per_partition(tag_master_messages(new_masters))
        previous = self.current()
        combined = fresh if previous is None else previous.select(*STATE_COLUMNS).unionByName(fresh.select(*STATE_COLUMNS))
        merged = latest_per_partition(combined).select(*STATE_COLUMNS)
        versions = self._versions()
        version = (versions[-1] + 1) if versions else 1
        merged.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        return version

    def dimension_state(self, live_only: bool = False) -> DataFrame:
        """Conformed latest row per (dimension, key) from the current version."""
        state = self.current()
        if state is None:
            raise ValueError(f"no dimension state at {self.path}")
        conformed = conform_state(latest_across_partitions(state))
        if live_only:
            conformed = conformed.where(~F.col("deleted")).drop("deleted")
        return conformed
