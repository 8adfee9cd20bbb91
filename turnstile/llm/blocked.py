"""Compares the members of groups in blocks, so that a group of any size is split over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """Deal each group's rows to blocks of about `most` members, and each pair of blocks to one place.

    Adds the columns own, low and high: a row of block `own` comes once for every
    pair (low, high) of blocks that it is part of. Each two members of a group
    meet in the pair of their blocks. Rows are partitioned and sorted by keys and pair.
    """
    large = rows.groupBy(*keys).agg(F.count("*").alias("members")).where(F.col("members") > most)
    number = F.coalesce(F.ceil(F.col("members") / most), F.lit(1)).cast("int")
    dealt = rows.join(large, keys, "left").withColumn("blocks", number)
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    place = [*keys, "low", "high"]
    return paired.drop("members", "blocks", "other").repartition(*place).sortWithinPartitions(*place)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of whole groups from batches sorted by integer keys, with the range of rows of each group."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        head, tail = (tuple(int(x[i]) for x in names) for i in (0, -1))
        if rest and head == tail == last:
            rest.append(batch)
            continue
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        starts = _starts(table, keys)
        yield table, list(zip(starts[:-1], starts[1:]))
        rest, last = table.slice(starts[-1]).to_batches(), tail
    if rest:
        table = pa.Table.from_batches(rest).combine_chunks()
        yield table, [(0, table.num_rows)]


def _starts(table: pa.Table, keys: list[str]) -> list[int]:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        column = table.column(key).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new).tolist()
