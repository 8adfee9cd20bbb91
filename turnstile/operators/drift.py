"""Which fields and JSON types arrive in each topic, beside those that the jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from turnstile.functions.schemas import LEDGER_FIELDS
from turnstile.operators.dimensions import DIMENSION_SPECS
from turnstile.operators.envelope import MESSAGE_ID, parse_envelope, row_image, unique_messages

#: By the end of a topic's name, the fields that the jobs read from its images, with their types. The ledger's entry number comes from the key.
READ_FIELDS = {"Value_Entry": {field: kind.simpleString() for field, kind, _ in LEDGER_FIELDS[1:]}} | {
    # The underscore tells items from tables whose names only end alike.
    ("_Item" if s.table == "Item" else s.table): dict.fromkeys((s.key_field, *s.label_fields), "string")
    for s in DIMENSION_SPECS
}


def read_fields(topic: Column) -> Column:
    """The fields read from a topic, as a map from name to type; empty for other topics."""
    found = F.lit(None)
    for end, fields in READ_FIELDS.items():
        found = F.when(topic.endswith(end), F.create_map(*[F.lit(x) for pair in fields.items() for x in pair])).otherwise(found)
    return F.coalesce(found, F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))


def json_type(value: Column, text: Column) -> Column:
    """text, whole, decimal, boolean, object, list or null, from a value as a variant and as text.

    The variant drops zeros behind the point, so the text tells whole numbers from others.
    """
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "text")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "list")
        .when(kind.isNull() | (kind == "VOID"), "null")
        .when(text.rlike("^-?[0-9]+$"), "whole")
        .otherwise("decimal")
    )


def field_types(topics: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: the type the jobs read it as, messages, and the first and last message time.

    A field that the jobs read counts as `missing` where an image lacks it. Messages
    without an image are left out. Most messages of a topic look alike, so they are
    counted by their whole layout before it is taken apart.
    """
    values, texts = (row_image(parse_envelope(F.col("value"), MapType(StringType(), t))) for t in (VariantType(), StringType()))

    def typed(name: Column, kind: Column) -> Column:
        return F.struct(name.alias("field"), kind.alias("json_type"))

    present = F.zip_with(F.map_entries("values"), F.map_entries("texts"), lambda v, t: typed(v["key"], json_type(v["value"], t["value"])))
    lacking = F.array_except(F.map_keys(read_fields(F.col("topic"))), F.map_keys("values"))
    layout = F.array_sort(F.array_distinct(F.concat(present, F.transform(lacking, lambda name: typed(name, F.lit("missing"))))))
    images = topics.select(*MESSAGE_ID, "timestamp", values.alias("values"), texts.alias("texts")).where("values is not null")
    layouts = unique_messages(images.select(*MESSAGE_ID, "timestamp", layout.alias("layout"))).groupBy("topic", "layout")
    counted = layouts.agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    fields = counted.select("topic", "messages", "first_time", "last_time", F.inline("layout")).groupBy("topic", "field", "json_type")
    found = fields.agg(F.sum("messages").alias("messages"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    read_as = F.try_element_at(read_fields(F.col("topic")), F.col("field"))
    return found.select("topic", "field", "json_type", read_as.alias("read_as"), "messages", "first_time", "last_time")
