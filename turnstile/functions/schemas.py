"""Declared schemas of the captured ERP tables, the change envelope and the outputs.

Source tables are read with fixed, hand-declared, all-nullable schemas: fields a
message carries beyond these are ignored, and no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DateType,
)

TOPIC_PREFIX = "erpcdc.ERPDB.dbo.KESTREL_TRADING_"

# Ledger ("Value Entry") row image: source field name, Spark type, our column name.
LEDGER_FIELDS: list[tuple[str, DataType, str]] = [
    ("Entry No_", LongType(), "entry_no"),
    ("Posting Date", LongType(), "posting_date"),
    ("Document Type", IntegerType(), "document_type"),
    ("Item No_", StringType(), "item_no"),
    ("Source No_", StringType(), "source_no"),
    ("Sales Amount (Actual)", DoubleType(), "sales_amount"),
    ("Cost Amount (Actual)", DoubleType(), "cost_amount"),
    ("Purchase Amount (Actual)", DoubleType(), "purchase_amount"),
    ("Item Ledger Entry Quantity", DoubleType(), "quantity"),
    ("Salespers__Purch_ Code", StringType(), "salesperson_code"),
    ("Location Code", StringType(), "location_code"),
    ("Document No_", StringType(), "document_no"),
]

LEDGER_ROW = StructType([StructField(src, t, True) for src, t, _ in LEDGER_FIELDS])

# Every master field any analytics dimension declares; all strings. One parse
# with this superset serves all seven dimensions, each of which reads only its
# own fields.
MASTER_ROW = StructType(
    [
        StructField(name, StringType(), True)
        for name in (
            "No_",
            "Code",
            "Description",
            "Name",
            "City",
            "Country_Region Code",
            "Item Category Code",
            "Product Group Code",
        )
    ]
)

SOURCE_INFO = StructType(
    [StructField("db", StringType()), StructField("schema", StringType()), StructField("table", StringType())]
)

CORRUPT_FIELD = "_corrupt_record"


def envelope_schema(row: StructType, with_source: bool = False, with_corrupt: bool = False) -> StructType:
    """The change message `{"payload": {"before", "after", "op", ...}}` for one row schema."""
    payload = [
        StructField("before", row, True),
        StructField("after", row, True),
        StructField("op", StringType(), True),
    ]
    if with_source:
        payload.append(StructField("source", SOURCE_INFO, True))
    fields = [StructField("payload", StructType(payload), True)]
    if with_corrupt:
        fields.append(StructField(CORRUPT_FIELD, StringType(), True))
    return StructType(fields)


KEY_SCHEMA = StructType([StructField("payload", StructType([StructField("Entry No_", LongType())]))])

# Columns of a topic as a Kafka reader returns them.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

DIMENSIONS = [
    "item_no",
    "item_name",
    "item_category_code_from_item",
    "item_category_name",
    "item_group_code_from_item",
    "item_group_name",
    "customer_no",
    "customer_name",
    "customer_city",
    "customer_country",
    "vendor_no",
    "vendor_name",
    "salesperson_code",
    "salesperson_name",
    "location_code",
    "location_name",
    "document_no",
    "transaction_type",
]

MEASURES = ["sales_turnover", "purchase_turnover", "quantity"]

EVENT_SCHEMA = StructType(
    [StructField("__time", TimestampType(), True)]
    + [StructField(d, StringType(), True) for d in DIMENSIONS]
    + [StructField(m, DoubleType(), True) for m in MEASURES]
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

METRICS = ["total_sales_turnover", "total_purchase_turnover", "total_quantity", "transaction_count"]

CUBE_SCHEMA = StructType(
    [StructField("__time", TimestampType(), True)]
    + [StructField(d, StringType(), True) for d in DIMENSIONS]
    + [
        StructField("total_sales_turnover", DoubleType(), True),
        StructField("total_purchase_turnover", DoubleType(), True),
        StructField("total_quantity", DoubleType(), True),
        StructField("transaction_count", LongType(), True),
        StructField("day", DateType(), True),
    ]
)
CUBE_COLUMNS = CUBE_SCHEMA.fieldNames()
CUBE_KEY = ["__time"] + DIMENSIONS

DIMENSION_STATE_SCHEMA = StructType(
    [
        StructField("dimension", StringType(), False),
        StructField("key", StringType(), False),
        StructField("label_1", StringType(), True),
        StructField("label_2", StringType(), True),
        StructField("label_3", StringType(), True),
        StructField("last_partition", IntegerType(), True),
        StructField("last_offset", LongType(), True),
        StructField("deleted", BooleanType(), True),
    ]
)
