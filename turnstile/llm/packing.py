"""Packs tokenised documents into training sequences of one length, with next to no padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from turnstile.llm.packing_plan import Plan, packing_plan
from turnstile.llm.text_bytes import text_column
from turnstile.llm.tokenizing import encoder, tokenizer_definition
from turnstile.session import scratch_dir


def _pieces(docs: DataFrame, definition: str, size: int, end_id: int) -> DataFrame:
    """Token ids of the documents, cut to at most `size`.

    `task` and `nth` say which of the pieces of its length a piece is: the nth
    that this task wrote. They hold once the result is stored.
    """
    id_field = docs.schema["doc_id"]
    names = ["task", "nth", "doc_id", "piece", "start", "length", "ids"]
    types = [IntegerType(), LongType(), id_field.dataType, IntegerType(), LongType(), IntegerType(), BinaryType()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for first, ids, at in encoder(definition, True).ids(text_column(batch, "text")):
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                totals = np.diff(at) + 1
                pieces = -(-totals // size)
                row = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = totals - (pieces - 1) * size
                length = np.where(piece == 0, head[row], size)
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * size)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = seen[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(length, minlength=size + 1)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(row), task, np.int32)),
                        pa.array(nth),
                        batch.column("doc_id").take(pa.array(first + row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length.astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                    ],
                    names,
                )

    schema = StructType([StructField(n, t) for n, t in zip(names, types)])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _place(plan: Plan, length: Column, rank: Column) -> Column:
    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sequence, offset = plan.place(lengths.to_numpy(zero_copy_only=False).astype(np.int64), ranks.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return place(length, rank)


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents (doc_id, text) into as few sequences of `sequence_length` tokens as fits allow.

    Every document ends with `end_id`. Only documents longer than a sequence are
    cut; their first piece takes the remainder, the others fill a sequence each.
    Returns doc_id, piece, start (tokens of the document before the piece),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset. Offsets
    within a sequence leave no gaps.

    Null and empty texts are one `end_id` each. Repeated rows are packed as often
    as they occur. No documents give no rows.

    The tokens are stored once. The histogram of lengths, which has at most
    `sequence_length` rows, is all that reaches Spark's driver.
    """
    spark = docs.sparkSession
    stored = scratch_dir(spark, "packing")
    _pieces(docs, tokenizer_definition(tokenizer_path), sequence_length, end_id).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    columns = ["doc_id", "piece", "start", "length", "ids"]

    full = pieces.where(F.col("length") == sequence_length)
    own_sequence = -1 - (F.col("nth") * (1 << 24) + F.col("task"))
    full = full.select(*columns, own_sequence.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    part = pieces.where(F.col("length") < sequence_length)
    by_task = part.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    histogram = np.zeros(sequence_length + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = packing_plan(histogram, sequence_length)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = _place(plan, F.col("length"), F.col("before") + F.col("nth"))
    placed = part.join(before, ["length", "task"]).withColumn("place", place)
    return full.unionByName(placed.select(*columns, "place.sequence_id", "place.offset"))


def packed_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids in place of the ids."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.as_buffer()) for x in ids], pa.int64())

    packed = pack_documents(docs, tokenizer_path, sequence_length)
    return packed.withColumn("ids", checksum("ids")).withColumnRenamed("ids", "ids_crc32")
