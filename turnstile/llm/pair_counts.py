"""How often the tokens of two tokenizers go together, counted over a whole corpus, and looked up per document.

The first pass aligns all texts and adds up, task by task, in how many documents each
linked pair of token ids occurs. The distinct pairs are dealt to shards, and each
shard gets a minimal perfect hash. Counts become dense vectors with one place for each
pair, which are summed as a tree. The second pass aligns the texts again and looks the
counts up; a stored key behind each place tells unknown pairs apart.

A pair is numbered below the product of both vocabulary sizes, so a shard's size is
bounded however large the corpus is. If all pairs together are too many for a
worker's memory, the second pass runs once for every part of the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import stored
from turnstile.llm.perfect_hash import ShardedHash, build_tables
from turnstile.llm.text_bytes import mix
from turnstile.llm.token_alignment import aligner

SHARDS = 256

#: Pairs that a task gathers before it passes their counts on.
TASK_PAIRS = 1_000_000

#: Rows of one shard that are added up in one task, and vectors summed at a time.
FAN_IN = 64

#: Pairs looked up in one pass, at about 20 bytes each in every worker.
PAIRS_PER_PASS = 8_000_000


class Tokenizers(NamedTuple):
    """The contents of the two tokenizer files, which tasks receive with their code."""

    first: str
    second: bytes

    @classmethod
    def read(cls, first: str, second: str) -> Tokenizers:
        with open(first, encoding="utf-8") as a, open(second, "rb") as b:
            return cls(a.read(), b.read())


def _shard(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) >> np.uint64(56)).astype(np.int64)


def _add_up(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
    return distinct, np.bincount(inverse, np.concatenate(docs), len(distinct)).astype(np.int64)


_SEEN = "shard int, part long, pairs array<long>, docs array<long>"


def _seen_rows(pairs: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """The counts by shard; `part` spreads the rows of a shard."""
    shards = _shard(pairs)
    order = np.argsort(shards, kind="stable")
    bounds = np.searchsorted(shards[order], np.arange(SHARDS + 1))
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x[order], pa.int64())) for x in (pairs, docs)]
    part = int(mix(np.array([len(pairs), int(pairs.sum())], np.uint64)).sum() >> np.uint64(1))
    fixed = [pa.array(np.arange(SHARDS), pa.int32()), pa.array(np.full(SHARDS, part), pa.int64())]
    return pa.RecordBatch.from_arrays([*fixed, *lists], ["shard", "part", "pairs", "docs"])


def linked_pairs(texts: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """In how many of the texts each pair occurs, by task and shard. The only column of `texts` is text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, size = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for links in aligner(*tokenizers).align(batch.column(0), False):
                distinct, found = np.unique(links.pairs, return_counts=True)
                pairs.append(distinct)
                docs.append(found)
                size += len(distinct)
                if size > 2 * TASK_PAIRS:
                    total = _add_up(pairs, docs)
                    if len(total[0]) > TASK_PAIRS:
                        yield _seen_rows(*total)
                        total = total[0][:0], total[1][:0]
                    pairs, docs, size = [total[0]], [total[1]], len(total[0])
        yield _seen_rows(*_add_up(pairs, docs))

    return texts.mapInArrow(count, _SEEN)


def _long_list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, pa.int64()))


def _hash_shard(key: tuple, rows: pa.Table) -> pa.Table:
    words, sizes, keys = build_tables(rows.column("pair").to_numpy())
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "words": _long_list(words.view(np.int64)), "sizes": _long_list(sizes), "pairs": _long_list(keys)})


def _numbers(column: pa.ChunkedArray, row: int = 0) -> np.ndarray:
    return column[row].values.to_numpy()


def _tables(rows: pa.Table) -> ShardedHash:
    found = {}
    for i, shard in enumerate(rows.column("shard").to_pylist()):
        words, sizes, keys = (_numbers(rows.column(c), i) for c in ("words", "sizes", "pairs"))
        found[shard] = (words.view(np.uint64), sizes, keys)
    return ShardedHash.join(found, SHARDS)


def _dense(seen: pa.Table, hashed: pa.Table) -> pa.Table:
    """One vector with the counts of all rows, by the pairs' numbers."""
    table = _tables(hashed)
    counts = np.zeros(len(table.keys), np.int64)
    for pairs, docs in zip(seen.column("pairs"), seen.column("docs")):
        pairs = pairs.values.to_numpy()
        counts[table.find(pairs, _shard(pairs))] += docs.values.to_numpy()
    same = {c: pa.array([hashed.column(c)[0].as_py()], pa.int32()) for c in ("shard", "lane")}
    return pa.table(same | {"counts": _long_list(counts)})


def _sum(rows: pa.Table) -> pa.Table:
    total = np.zeros(len(_numbers(rows.column("counts"))), np.int64)
    for i in range(rows.num_rows):
        total += _numbers(rows.column("counts"), i)
    return pa.table({c: rows.column(c)[:1] for c in ("shard", "lane")} | {"counts": _long_list(total)})


def count_pairs(seen: DataFrame) -> DataFrame:
    """For each shard its hash and the number of documents of each of its pairs."""
    distinct = seen.select("shard", F.explode("pairs").alias("pair")).distinct()
    schema = "shard int, words array<long>, sizes array<long>, pairs array<long>"
    hashed = stored(distinct.groupBy("shard").applyInArrow(_hash_shard, schema), "pair-hash")
    lanes = -(-(seen.groupBy("shard").count().agg(F.max("count")).first()[0] or 1) // FAN_IN)
    dealt = seen.withColumn("lane", F.pmod(F.xxhash64("part"), F.lit(lanes)).cast("int"))
    targets = hashed.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    vector = "shard int, lane int, counts array<long>"
    counts = dealt.groupBy("shard", "lane").cogroup(targets.groupBy("shard", "lane")).applyInArrow(_dense_or_none, vector)
    while lanes > 1:
        lanes = -(-lanes // FAN_IN)
        counts = counts.withColumn("lane", F.col("lane") % lanes).groupBy("shard", "lane").applyInArrow(_sum, vector)
    return stored(hashed.join(counts.drop("lane"), "shard"), "pair-counts")


def _dense_or_none(seen: pa.Table, hashed: pa.Table) -> pa.Table:
    """A shard without pairs has no hash, and gives no row."""
    if hashed.num_rows:
        return _dense(seen, hashed)
    return pa.table({"shard": pa.array([], pa.int32()), "lane": pa.array([], pa.int32()), "counts": pa.array([], pa.list_(pa.int64()))})


def highest_counts(counted: DataFrame, second_ids: int) -> dict[int, int]:
    """For each id of the first tokenizer the highest count of its pairs: at most one entry per token of the vocabulary."""
    both = counted.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    best = both.groupBy(F.floor(F.col("p.pairs") / second_ids).alias("id")).agg(F.max("p.counts").alias("most"))
    return {r["id"]: r["most"] for r in best.collect()}


_RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align_documents(docs: DataFrame, tokenizers: Tokenizers, pairs_per_pass: int = PAIRS_PER_PASS) -> DataFrame:
    """Per row of (doc_id, text): tokens, groups and links of both tokenizers, and how common the links are.

    n_best counts the links whose pair occurs in as many documents as any pair with the
    same first token, count_sum adds up the documents of all links. groups_sha256 is the
    digest of the groups, `a1,a2|b1;a3|b2,b3`. Texts that are null, empty or not spelled
    exactly by both tokenizers have zeros and ''. Rows with one doc_id stay apart.
    """
    spark = docs.sparkSession
    counted = count_pairs(stored(linked_pairs(docs.select("text"), tokenizers), "linked-pairs"))
    second_ids = len(aligner(*tokenizers).second.widths)
    most = np.zeros(len(aligner(*tokenizers).first.widths), np.int64)
    for first, count in highest_counts(counted, second_ids).items():
        most[first] = count
    parts: list[list[int]] = [[]]
    held = 0
    for shard, size in sorted(map(tuple, counted.select("shard", F.size("pairs")).collect())):
        if held + size > pairs_per_pass and parts[-1]:
            parts.append([])
            held = 0
        parts[-1].append(shard)
        held += size
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for number, shards in enumerate(parts, 1):
        rows = counted.where(F.col("shard").isin(shards)).toArrow()
        counts = np.concatenate([np.zeros(0, np.int64), *[_numbers(rows.column("counts"), i) for i in range(rows.num_rows)]])
        table = spark.sparkContext.broadcast((*_tables(rows), counts, most))
        last = number == len(parts)
        key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
        schema = f"{key}, {_RESULT}" if last else f"{key}, text string, n_best long, count_sum long"
        found = found.mapInArrow(_look_up(tokenizers, table, last), schema)
        found = found if last else stored(found, "alignment")
    return found


def _look_up(tokenizers: Tokenizers, table, last: bool):
    """Adds the counts of the table's pairs to what earlier passes found; the last pass returns the documents' figures."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *parts, counts, most = table.value
        hashed, own = ShardedHash(*parts), aligner(*tokenizers)
        counts = np.append(counts, 0)
        for batch in batches:
            for links in own.align(batch.column(1), last):
                n = len(links.n_first)
                number = hashed.find(links.pairs, _shard(links.pairs))
                documents = counts[number]
                best = (number >= 0) & (documents == most[links.pairs // len(own.second.widths)])
                rows = batch.slice(links.first, n)
                sums = [np.bincount(links.rows, links.times * x, n).astype(np.int64) for x in (best, documents)]
                columns = {"doc_id": rows.column(0)}
                if last:
                    all_links = np.bincount(links.rows, links.times, n).astype(np.int64)
                    digests = [sha256(g.encode()).hexdigest() if g else "" for g in links.groups]
                    columns |= {"n_a": links.n_first, "n_b": links.n_second, "n_groups": links.n_groups, "n_links": all_links}
                else:
                    columns["text"] = rows.column(1)
                columns |= {c: rows.column(2 + i).to_numpy() + sums[i] for i, c in enumerate(("n_best", "count_sum"))}
                if last:
                    columns["groups_sha256"] = pa.array(digests, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return look_up
