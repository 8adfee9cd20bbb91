"""Change capture from database extracts: snapshots, diffs, topic routing, encoding.

These produce the same change messages the capture service publishes, from
plain table reads: a snapshot emits every row once, and a diff of two
extractions emits inserts, updates and deletes (each delete followed by a
tombstone). Messages carry a JSON key and a JSON value, each with its schema.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

from turnstile.functions.schemas import LEDGER_FIELDS, LEDGER_ROW

SERVER_NAME = "erpcdc"
LEDGER_SOURCE = ("ERPDB", "dbo", "KESTREL TRADING$Value Entry")

# Tables the analytics reads, as captured (schema.table, regular expressions).
CAPTURE_INCLUDE = (
    r"dbo\.KESTREL TRADING\$(Item|Item Category|Product Group|Customer|Vendor|Salesperson_Purchaser|Location|Value Entry)",
)
# The same tables as they appear at the end of topic names.
CAPTURED_TABLE_SUFFIXES = (
    "Item",
    "Item_Category",
    "Product_Group",
    "Customer",
    "Vendor",
    "Salesperson_Purchaser",
    "Location",
    "Value_Entry",
)

# Columns of the ledger extract compared by a diff (all but extract_no and row_version).
EXTRACT_VALUE_COLUMNS = [name for _, _, name in LEDGER_FIELDS if name != "entry_no"]


def topic_name(prefix: str | Column, db: Column, schema: Column, table: Column) -> Column:
    """`prefix.db.schema.table`, with every space and `$` replaced by `_`."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.regexp_replace(F.concat_ws(".", p, db, schema, table), r"[ $]", "_")


def literal_topic(prefix: str, db: str, schema: str, table: str) -> str:
    import re

    return re.sub(r"[ $]", "_", ".".join([prefix, db, schema, table]))


def include_filter(schema: Column, table: Column, patterns: tuple[str, ...] = CAPTURE_INCLUDE) -> Column:
    """True when `schema.table` matches one of the patterns over the whole string."""
    name = F.concat_ws(".", schema, table)
    anchored = "^(?:" + "|".join(patterns) + ")$"
    return name.rlike(anchored)


# --- encoding ---------------------------------------------------------------------------

_CONNECT_TYPES = {LongType: "int64", IntegerType: "int32", DoubleType: "double"}


def _connect_type(t: DataType) -> str:
    return _CONNECT_TYPES.get(type(t), "string")


def ledger_value_schema(topic: str) -> str:
    """The Connect schema text embedded in every ledger change value."""
    row = {
        "type": "struct",
        "fields": [{"type": _connect_type(t), "optional": src != "Entry No_", "field": src} for src, t, _ in LEDGER_FIELDS],
        "optional": True,
        "name": f"{topic}.Value",
    }
    return json.dumps(
        {
            "type": "struct",
            "fields": [
                dict(row, field="before"),
                dict(row, field="after"),
                {"type": "string", "optional": False, "field": "op"},
            ],
            "optional": False,
            "name": f"{topic}.Envelope",
        },
        separators=(",", ":"),
    )


def ledger_key_schema(topic: str) -> str:
    return json.dumps(
        {
            "type": "struct",
            "fields": [{"type": "int64", "optional": False, "field": "Entry No_"}],
            "optional": False,
            "name": f"{topic}.Key",
        },
        separators=(",", ":"),
    )


def ledger_image(prefix: str = "") -> Column:
    """A struct with the ledger's source field names from flat, typed columns."""
    return F.struct(*[F.col(prefix + name).cast(t).alias(src) for src, t, name in LEDGER_FIELDS])


def with_schema(schema_text: str, payload_json: Column) -> Column:
    return F.concat(F.lit('{"schema":'), F.lit(schema_text), F.lit(',"payload":'), payload_json, F.lit("}"))


def encode_key(topic: str, entry_no: Column) -> Column:
    payload = F.to_json(F.struct(entry_no.alias("Entry No_")))
    return with_schema(ledger_key_schema(topic), payload)


def encode_value(topic: str, before: Column, after: Column, op: Column) -> Column:
    """The change value: schema plus `payload{before, after, op}`; NULL fields are written as null."""
    payload = F.to_json(F.struct(before.alias("before"), after.alias("after"), op.alias("op")), {"ignoreNullFields": "false"})
    return with_schema(ledger_value_schema(topic), payload)


def epoch_millis_utc(local_time: Column) -> Column:
    """Epoch milliseconds of a zone-less date-time read as UTC (independent of the session zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, local_time.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1000)).cast("long")


def extract_as_ledger_columns(extract: DataFrame) -> DataFrame:
    """Extract rows in the ledger's declared types: time as epoch ms (UTC), decimals as nearest doubles."""
    cols = []
    for src, t, name in LEDGER_FIELDS:
        if name == "posting_date":
            cols.append(epoch_millis_utc(F.col("posting_date")).alias(name))
        else:
            cols.append(F.col(name).cast(t).alias(name))
    return extract.select(*cols, *[c for c in extract.columns if c not in {n for _, _, n in LEDGER_FIELDS}])


def snapshot_events(extract: DataFrame, prefix: str = SERVER_NAME, source: tuple[str, str, str] = LEDGER_SOURCE) -> DataFrame:
    """Every extract row once as a snapshot (`r`) message, with its key and value."""
    topic = literal_topic(prefix, *source)
    flat = extract_as_ledger_columns(extract)
    img = ledger_image()
    return flat.select(
        F.lit(topic).alias("topic"),
        *[F.col(n) for _, _, n in LEDGER_FIELDS],
        F.lit("r").alias("op"),
        encode_key(topic, F.col("entry_no")).alias("key"),
        encode_value(topic, F.lit(None).cast(LEDGER_ROW), img, F.lit("r")).alias("value"),
    )


def diff_extracts(old: DataFrame, new: DataFrame, key: str = "entry_no", version: str = "row_version") -> DataFrame:
    """Inserts (c), updates (u) and deletes (d) that turn `old` into `new`.

    A full outer join on the key; a row is an update when any value column
    differs, NULL-safe. `changed_columns` lists differing columns in ascending
    order (NULL for inserts and deletes). Both images ride along as `o_*` / `n_*`.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in new.columns])
    j = o.join(n, F.col(f"o_{key}") == F.col(f"n_{key}"), "full_outer")
    compared = sorted(EXTRACT_VALUE_COLUMNS)
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in compared])
    )
    op = (
        F.when(F.col(f"o_{key}").isNull(), F.lit("c"))
        .when(F.col(f"n_{key}").isNull(), F.lit("d"))
        .when(F.size(diffs) > 0, F.lit("u"))
    )
    return (
        j.select(
            F.coalesce(F.col(f"o_{key}"), F.col(f"n_{key}")).alias(key),
            op.alias("op"),
            F.col(f"o_{version}").alias(f"before_{version}"),
            F.col(f"n_{version}").alias(f"after_{version}"),
            F.when(op == F.lit("u"), F.array_sort(diffs)).alias("changed_columns"),
            *[F.col(c) for c in j.columns],
        )
        .where(F.col("op").isNotNull())
    )


def encode_changes(diff: DataFrame, prefix: str = SERVER_NAME, source: tuple[str, str, str] = LEDGER_SOURCE) -> DataFrame:
    """Change messages for a diff: one per change, plus a tombstone (NULL value) after each delete.

    `seq` orders the messages of one key: the change, then its tombstone.
    """
    topic = literal_topic(prefix, *source)

    def image(side: str) -> Column:
        parts = []
        for src, t, name in LEDGER_FIELDS:
            c = F.col(f"{side}_{name}")
            if name == "posting_date":
                c = epoch_millis_utc(c)
            parts.append(c.cast(t).alias(src))
        return F.when(F.col(f"{side}_entry_no").isNotNull(), F.struct(*parts))

    before = F.when(F.col("op").isin("u", "d"), image("o"))
    after = F.when(F.col("op").isin("c", "u"), image("n"))
    change = diff.select(
        F.lit(topic).alias("topic"),
        "entry_no",
        "op",
        F.lit(0).alias("seq"),
        encode_key(topic, F.col("entry_no")).alias("key"),
        encode_value(topic, before, after, F.col("op")).alias("value"),
    )
    tombstones = diff.where(F.col("op") == F.lit("d")).select(
        F.lit(topic).alias("topic"),
        "entry_no",
        F.lit(None).cast("string").alias("op"),
        F.lit(1).alias("seq"),
        encode_key(topic, F.col("entry_no")).alias("key"),
        F.lit(None).cast("string").alias("value"),
    )
    return change.unionByName(tombstones)
