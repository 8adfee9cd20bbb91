"""Token counts of whole texts, without returning any token."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.text_bytes import text_column
from turnstile.llm.tokenizing import encoder, tokenizer_definition


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of a text by a tokenizers JSON file.

    Only lengths return from the Arrow function. Inside it, batches hold about
    equally many bytes, and long texts are split at spaces where no token can
    reach over. A null text counts as empty, with 0 tokens.
    """
    definition = tokenizer_definition(tokenizer_path)

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], ["text"])
        return pa.array(encoder(definition, False).counts(text_column(batch, "text")), pa.int64())

    return lengths(text)


def document_token_counts(docs: DataFrame, tokenizer_path: str, context_length: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the model's context.

    One row per input row, repeated ids included; other columns are dropped.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > context_length)
