"""Decoding of change messages: identity, envelope, row image.

A message is identified by (topic, partition, offset). Exports may hold the
same message more than once at the same offset; those copies are one message.
A producer replay at a new offset is a separate message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from turnstile.functions.schemas import (
    KEY_SCHEMA,
    LEDGER_FIELDS,
    LEDGER_ROW,
    MASTER_ROW,
    envelope_schema,
)

MESSAGE_ID = ["topic", "partition", "offset"]


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies at one offset are identical, so any survivor is right. Callers
    project to the columns they need first, so the shuffle carries narrow rows.
    """
    return df.dropDuplicates(MESSAGE_ID)


def is_json(value: Column) -> Column:
    """Whether bytes are one JSON value in UTF-8 and nothing else.

    The parser stops at the end of the first value. As the only element of an
    array, the value must be followed by the closing bracket.
    """
    elements = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")), "array<string>")
    return F.coalesce(F.is_valid_utf8(value) & (F.size(elements) == 1), F.lit(False))


def parse_envelope(value: Column, row_schema, with_source: bool = False) -> Column:
    """The message value (bytes) parsed against the envelope of one row schema; NULL if it isn't JSON.

    As in `is_json`, the value is the only element of an array, so one pass parses and checks it.
    """
    text = F.concat(F.lit("["), value.cast("string"), F.lit("]"))
    parsed = F.array(F.from_json(text, ArrayType(envelope_schema(row_schema, with_source=with_source))))
    # The filter binds the parsed array, so that its size and its element come from the same pass.
    alone = F.filter(parsed, lambda elements: F.size(elements) == 1)
    return F.when(F.is_valid_utf8(value), F.get(F.get(alone, F.lit(0)), F.lit(0)))


def row_image(envelope: Column) -> Column:
    """The after image, or else the before image, as one whole struct."""
    return F.coalesce(envelope["payload"]["after"], envelope["payload"]["before"])


def image_side(envelope: Column) -> Column:
    return (
        F.when(envelope["payload"]["after"].isNotNull(), F.lit("after"))
        .when(envelope["payload"]["before"].isNotNull(), F.lit("before"))
    )


def key_entry_no(key: Column) -> Column:
    """Entry number from a ledger message key `{"payload": {"Entry No_": N}}`."""
    return F.from_json(key.cast("string"), KEY_SCHEMA)["payload"]["Entry No_"]


def ledger_image_columns(image: Column) -> list[Column]:
    """The ledger image's fields under our snake-case names."""
    return [image[src].alias(name) for src, _, name in LEDGER_FIELDS]


def decode_ledger(topic: DataFrame, dedupe: bool = True) -> DataFrame:
    """Flat, typed ledger changes: identity, message time, key, op, image fields.

    The JSON is parsed before de-duplication, so the shuffle that removes
    exported copies moves a dozen typed columns instead of raw JSON text.
    """
    env = parse_envelope(F.col("value"), LEDGER_ROW)
    parsed = topic.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("message_time"),
        key_entry_no(F.col("key")).alias("key_entry_no"),
        F.col("value").isNull().alias("is_tombstone"),
        env.alias("env"),
    )
    flat = parsed.select(
        "topic",
        "partition",
        "offset",
        "message_time",
        "key_entry_no",
        F.coalesce(F.col("env.payload").isNotNull(), F.lit(False)).alias("parse_ok"),
        "is_tombstone",
        F.col("env.payload.op").alias("op"),
        image_side(F.col("env")).alias("image_side"),
        *ledger_image_columns(row_image(F.col("env"))),
    )
    return unique_messages(flat) if dedupe else flat


def decode_masters(topic: DataFrame) -> DataFrame:
    """Master changes parsed once with the superset of all dimension fields.

    Filters on parsed fields would move below the parsing and then parse each
    message anew for every field they test. They don't move below an `explode`, here of one element.
    """
    env = F.explode(F.array(parse_envelope(F.col("value"), MASTER_ROW))).alias("env")
    return topic.select("topic", "partition", "offset", "timestamp", env).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("env.payload.op").alias("op"),
        row_image(F.col("env")).alias("image"),
    )
