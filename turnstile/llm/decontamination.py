"""Finds passages of benchmark items in documents, so that models aren't trained on their tests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.llm.pattern_search import PatternIndex
from turnstile.llm.text_bytes import Block, Spans, blocks, lower_ascii, span_hashes, text_column, word_bytes, words
from turnstile.session import scratch_dir

#: Benchmark text that is searched for at once. A larger benchmark takes several passes over the documents.
PASS_BYTES = 4 << 20

_SPACE = 0x20
_LETTERS = lower_ascii()


_INSIDE = word_bytes()


def normalised(block: Block) -> tuple[np.ndarray, np.ndarray, Spans]:
    """The block's words in lower case with one space between them, where each begins there, and their spans.

    Each row begins and ends with a space, so that two spaces part the rows and
    a pattern of whole words with spaces around them never spans two rows.
    """
    found = words(block, _INSIDE)
    row = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    ends = np.cumsum(found.ends - found.starts + 1) + row + 1
    text = np.full(int(len(block.data[_INSIDE[block.data]]) + len(row) + len(found.rows) - 1), _SPACE, np.uint8)
    letters = np.ones(len(text), bool)
    letters[ends - 1] = False
    heads = found.rows[:-1] + np.arange(len(found.rows) - 1)
    sizes = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    letters[heads + sizes[found.rows[:-1]]] = False
    text[letters] = _LETTERS[block.data[_INSIDE[block.data]]]
    return text, ends - 1 - (found.ends - found.starts), found


class BenchmarkIndex:
    """Windows of `n` consecutive words of each item; an item with fewer words is one window."""

    def __init__(self, items: list[tuple[str | None, str]], n: int):
        self.names = sorted({name for name, _ in items if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        texts = pa.array([text for _, text in items], pa.large_string())
        block = next(blocks(texts, 1 << 62), Block(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        data, begins, found = normalised(block)
        each = np.diff(found.rows)
        windows = np.where(each >= n, each - n + 1, np.minimum(each, 1))
        item = np.repeat(np.arange(len(each)), windows)
        first = np.repeat(found.rows[:-1], windows) + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        size = np.minimum(each, n)[item]
        starts = begins[first] - 1
        last = first + size - 1
        ends = begins[last] + (found.ends - found.starts)[last] + 1
        _, kept, same = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self.patterns = PatternIndex(data, starts[kept], ends[kept])
        self.sizes = size[kept]
        own = np.array([number.get(name, -1) for name, _ in items], np.int64)[item]
        pairs = np.unique(np.stack([same, own], 1)[own >= 0], axis=0)
        self.item_of = pairs[:, 1]
        self.items_at = np.searchsorted(pairs[:, 0], np.arange(len(kept) + 1))

    def hits(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words before each row, changes in the cover of words, and pairs of a row and an item found in it."""
        text, begins, found = normalised(block)
        at, pattern = self.patterns.find(text)
        word = np.searchsorted(begins, at + 1)
        cover = np.zeros(len(begins) + 1, np.int64)
        np.add.at(cover, word, 1)
        np.add.at(cover, word + self.sizes[pattern], -1)
        row = np.searchsorted(found.rows, word, "right") - 1
        number = self.items_at[pattern + 1] - self.items_at[pattern]
        member = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        item = self.item_of[np.repeat(self.items_at[pattern], number) + member]
        return found.rows, cover, np.repeat(row, number), item


def _lists(rows: np.ndarray, size: int, values: pa.Array) -> pa.Array:
    """A list for each of `size` rows; rows[i] is the row of values[i], in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)), values)


def _search(docs: DataFrame, items: list[tuple[str | None, str]], n: int) -> DataFrame:
    """Add what these items hit to the columns n_words, passages and items."""
    index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, n))
    schema = docs.schema
    passage = pa.struct([("first", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = index.value.names
        for batch in batches:
            for block in blocks(text_column(batch, "text")):
                size = len(block.offsets) - 1
                own = batch.slice(block.first, size)
                rows, cover, row, item = index.value.hits(block)
                before = own.column("passages")
                parents = before.value_parent_indices().to_numpy(zero_copy_only=False)
                if len(parents):
                    earlier = before.flatten()
                    np.add.at(cover, rows[parents] + earlier.field("first").to_numpy(zero_copy_only=False), 1)
                    np.add.at(cover, rows[parents] + earlier.field("end").to_numpy(zero_copy_only=False), -1)
                hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
                fresh = np.zeros(len(hit) - 1, bool)
                fresh[rows] = True
                first = np.flatnonzero(hit[1:] & (~hit[:-1] | fresh))
                end = np.flatnonzero(hit[:-1] & (~hit[1:] | fresh))
                of = np.searchsorted(rows, first, "right") - 1
                spans = [pa.array((x - rows[of]).astype(np.int32)) for x in (first, end)]
                found = {(r, names[i]) for r, i in zip(row.tolist(), item.tolist())}
                held = own.column("items")
                found |= set(zip(held.value_parent_indices().to_pylist(), held.flatten().to_pylist()))
                pairs = sorted(found)
                new = {
                    "n_words": pa.array(np.diff(rows)),
                    "passages": _lists(of, size, pa.StructArray.from_arrays(spans, fields=list(passage))),
                    "items": _lists(np.array([r for r, _ in pairs], np.int64), size, pa.array([x for _, x in pairs], pa.string())),
                }
                yield pa.RecordBatch.from_arrays([new.get(x, own.column(x) if x in own.schema.names else None) for x in schema.names], schema.names)

    return docs.mapInArrow(search, StructType(schema.fields))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Passages of benchmark items (item_id, text) in documents (doc_id, text).

    Adds to each row's doc_id and text: n_words; `passages`, the ranges of words
    (end exclusive) inside any occurrence of `window` consecutive words of an
    item; and `items`, the ids found, as sorted strings. Words are compared in
    lower case (A-Z only) and without what lies between them. An item of fewer
    words counts as a whole. Null and wordless texts have no passages; items
    without words occur nowhere. An item without an id marks words but has no
    name to list. Repeated rows are searched each on their own.

    The benchmark is sent to the executors in parts of at most `PASS_BYTES` (or
    one item), each part with a pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("name"), "text")
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = -(-size // PASS_BYTES) or 1
    found = docs.select(
        "doc_id",
        "text",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first: int, end: int>>").alias("passages"),
        F.array().cast("array<string>").alias("items"),
    )
    for part in range(parts):
        if part:
            stored = scratch_dir(spark, "decontamination")
            found.write.parquet(stored)
            found = spark.read.parquet(stored)
        own = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part)
        found = _search(found, [(row["name"], row["text"]) for row in own.collect()], window)
    return found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and a digest of the items these come from."""
    found = benchmark_passages(docs, benchmark, window)
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without benchmark passages of `window` words or more; ids must be unique and not null to be told apart.

    Items of fewer words, such as a mere "yes", occur in clean documents too.
    """
    long = F.exists("passages", lambda x: x["end"] - x["first"] >= window)
    hit = benchmark_passages(docs, benchmark, window).where(long).select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")
