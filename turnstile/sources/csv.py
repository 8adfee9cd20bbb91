"""CSV export and import that round-trips NULL versus empty text, quotes, commas and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

EMPTY_MARK = "\x01"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """A folder of CSV files with a header; NULL is an empty unquoted field, empty text is quoted."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV folder read with a declared schema; fields may span lines inside quotes.

    The reader marks quoted empty fields with a control character, which then
    becomes empty text; without it they would read as NULL or as two quotes.
    """
    options = CSV_OPTIONS | {"emptyValue": EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}
    table = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return table.withColumns({c: F.when(F.col(c) == EMPTY_MARK, "").otherwise(F.col(c)) for c in texts}) if texts else table
