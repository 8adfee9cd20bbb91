"""Links documents whose sets of word shingles are similar, and names the groups that links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.blocked import block_pairs, whole_groups
from turnstile.llm.components import connected_components, stored
from turnstile.llm.parity_sketch import bit_distance, bit_sketch, chunk_signatures, long_lists, set_identity, shingle_sets
from turnstile.llm.text_bytes import blocks, text_column

#: Members of a signature's group that one task compares with each other: by sketches, and by whole sets.
BLOCK_MEMBERS, BLOCK_SETS = 4096, 1024

#: What names a block of a signature's group.
BLOCK_KEYS = ["signature", "low", "high"]

#: Rows of long keys that are sent to all executors at most (about 80 MB); more are joined by a shuffle.
BROADCAST_KEYS = 5_000_000


class SimilarTexts:
    """One run of the join over documents (doc_id, text): sets of `width`-word shingles, linked from `percent` similarity on."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.width, self.percent = width, percent
        self.docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        self.members = stored(self._sketched(), "sketches")
        self.sets = self.members.where("size > 0").dropDuplicates(["set_id"]).select("set_id", "size", "sketch", "text_key")

    def _sketched(self) -> DataFrame:
        """Per document: set_id (null without words), size, bit sketch, and signatures with how many of them it can spare.

        Copies have the same set_id. Only the first document of a set in each task
        carries signatures, so that groups of copies don't weigh on the join.
        """
        width, percent = self.width, self.percent
        names = ["doc_id", "text_key", "set_id", "size", "sketch", "signatures", "spare"]

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int | None] = set()
            for batch in batches:
                for block in blocks(text_column(batch, "text")):
                    found = shingle_sets(block, width)
                    ids = [set_identity(x) if len(x) else None for x in found]
                    signatures, spare = [], []
                    for set_id, tokens in zip(ids, found):
                        own = [] if set_id in seen else chunk_signatures(tokens, percent)
                        seen.add(set_id)
                        signatures.append(np.concatenate([np.zeros(0, np.uint64), *(x for x, _ in own)]))
                        spare.append(np.concatenate([np.zeros(0, np.uint64), *(np.full(len(x), n, np.uint64) for x, n in own)]))
                    rows = batch.slice(block.first, len(found))
                    columns = [pa.array(ids, pa.int64()), pa.array([len(x) for x in found], pa.int64())]
                    columns += [pa.array([bit_sketch(x, percent) for x in found], pa.binary()), long_lists(signatures), long_lists(spare)]
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_key"), *columns], names)

        kind = self.docs.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {kind}, text_key long, set_id long, size long, sketch binary, signatures array<long>, spare array<long>"
        return self.docs.mapInArrow(sketch, schema)

    def shared_signatures(self) -> DataFrame:
        """Signatures (signature, set_id) that several sets have, without the most common ones that each set can spare."""
        each = self.members.select("set_id", F.explode(F.arrays_zip("signatures", "spare")).alias("x")).select("set_id", "x.*")
        # Running windows stream through their rows: the group of a common signature is never held in memory.
        order = Window.partitionBy("signatures").orderBy("set_id")
        neighbours = {"before": F.lag("set_id").over(order), "after": F.lead("set_id").over(order)}
        shared = each.withColumns(neighbours).where("before <> set_id or after <> set_id")
        shared = stored(shared.select(F.col("signatures").alias("signature"), "set_id", "spare"), "signatures").distinct()
        frequency = shared.groupBy("signature").agg(F.count("*").alias("n"))
        common_first = Window.partitionBy("set_id", F.col("signature").bitwiseAND(F.lit(1))).orderBy(F.desc("n"), F.desc("signature"))
        ranked = shared.join(frequency, "signature").withColumn("rank", F.row_number().over(common_first))
        return stored(ranked.where("rank > spare").select("signature", "set_id"), "signatures")

    def _may_link(self, pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) of sets whose sizes and bit sketches allow a link."""
        percent = self.percent

        @F.arrow_udf("long")
        def distance(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array([bit_distance(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())

        for side in ("a", "b"):
            own = self.sets.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}"))
            pairs = pairs.join(own, side)
        near = pairs.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        bound = (100 - percent) * (F.col("size_a") + F.col("size_b"))
        return near.where((100 + percent) * distance("sketch_a", "sketch_b") <= bound).select("a", "b")

    def _tokens(self, set_ids: DataFrame) -> DataFrame:
        """The shingles of the given sets, made again from one text each."""
        width = self.width
        keys = self.sets.join(set_ids, "set_id", "left_semi").select("text_key").distinct()
        if keys.count() <= BROADCAST_KEYS:
            keys = F.broadcast(keys)

        def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(text_column(batch, "text")):
                    found = [x for x in shingle_sets(block, width) if len(x)]
                    yield pa.RecordBatch.from_arrays([pa.array([set_identity(x) for x in found], pa.int64()), long_lists(found)], ["set_id", "tokens"])

        texts = self.docs.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]).select("text")
        return stored(texts.mapInArrow(tokens, "set_id long, tokens array<long>").dropDuplicates(["set_id"]), "shingles")

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """The pairs that link by their whole sets."""
        pairs = stored(self._may_link(pairs), "pairs")
        tokens = self._tokens(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct())
        for side in ("a", "b"):
            pairs = pairs.join(tokens.select(F.col("set_id").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
        common = F.size(F.array_intersect("tokens_a", "tokens_b"))
        union = F.size("tokens_a") + F.size("tokens_b") - common
        return stored(pairs.where(100 * common >= self.percent * union).select("a", "b"), "links")

    def _between(self, shared: DataFrame, groups: DataFrame) -> DataFrame:
        """Signatures (signature, set_id, label) whose sets aren't all connected yet; the label names a set's group so far."""
        label = F.coalesce("component", "set_id")
        shared = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("signature", "set_id", label.alias("label"))
        mixed = shared.groupBy("signature").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
        return stored(shared.join(mixed, "signature", "left_semi"), "signatures")

    def _candidates(self, between: DataFrame) -> DataFrame:
        """The sets that may link, by size and bit sketch, with a set of another group that shares a signature."""
        percent = self.percent

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, groups in whole_groups(batches, BLOCK_KEYS):
                ids, labels, sizes, own, low, high = (table.column(c).to_numpy() for c in ("set_id", "label", "size", "own", "low", "high"))
                sketches, near = table.column("sketch").to_pylist(), np.zeros(len(ids), bool)
                for start, end in groups:
                    bits = _same_length(sketches[start:end])
                    for i in range(start, end):
                        if own[i] != low[i]:
                            continue
                        rest = slice(i + 1, end) if low[i] == high[i] else slice(start, end)
                        apart = labels[rest] != labels[i]
                        apart &= (own[rest] == high[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
                        other = np.flatnonzero(apart) + rest.start
                        differ = np.bitwise_count(bits[other - start] ^ bits[i - start]).sum(1, dtype=np.int64)
                        other = other[(100 + percent) * differ <= (100 - percent) * (sizes[other] + sizes[i])]
                        near[other] = True
                        near[i] |= len(other) > 0
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(ids[near]))], ["set_id"])

        rows = between.join(self.sets.drop("text_key"), "set_id")
        return stored(block_pairs(rows, ["signature"], "set_id", BLOCK_MEMBERS).mapInArrow(compare, "set_id long").distinct(), "candidates")

    def _links_between(self, shared: DataFrame, groups: DataFrame) -> DataFrame:
        """Links (a, b) that connect all groups with a link between them.

        Whole sets are compared where they meet, and a task returns no more links
        than it needs to connect its sets. So a large group of near copies gives
        about as many rows as it has members, however many of its pairs link.
        """
        percent = self.percent
        between = self._between(shared, groups)
        candidates = self._candidates(between)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, groups in whole_groups(batches, BLOCK_KEYS):
                for start, end in groups:
                    group = table.slice(start, end - start)
                    ids, labels = group.column("set_id").to_numpy(), group.column("label").to_numpy()
                    pairs = connecting_pairs(group.column("tokens").to_pylist(), labels, percent)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

        rows = between.join(self._tokens(candidates), "set_id")
        return stored(block_pairs(rows, ["signature"], "set_id", BLOCK_SETS).mapInArrow(compare, "a long, b long").distinct(), "links")

    def components(self) -> DataFrame:
        """Per document: its doc_id, size of its set, and component_id, the smallest doc_id that links lead to.

        First each set is compared with the first set of every signature it
        shares, which joins groups of near copies without pairing all their
        members. Then all sets that share a signature but aren't connected are
        compared, so no link that would connect two groups is missed.
        """
        shared = self.shared_signatures()
        order = Window.partitionBy("signature").orderBy("set_id").rowsBetween(Window.unboundedPreceding, 0)
        led = shared.select(F.first("set_id").over(order).alias("a"), F.col("set_id").alias("b"))
        links = self._linked(led.where("a < b").distinct())
        groups = connected_components(links.union(self._links_between(shared, connected_components(links))))
        label = F.coalesce("component", "set_id")
        labelled = self.members.select("doc_id", "size", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        labelled = labelled.select("doc_id", "size", label.alias("label"))
        least = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
        return labelled.join(least, "label", "left").select("doc_id", "size", F.coalesce("least", "doc_id").alias("component_id"))


def connecting_pairs(sets: list[list[int]], labels: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of places of sets that link, enough to connect all labels that links connect.

    Sets of one label count as connected. Each set is compared with all those not
    yet connected with it, by looking up its tokens among theirs.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    _, tokens = np.unique(np.concatenate([np.asarray(x, np.int64) for x in sets]), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    known, label, pairs = np.zeros(len(tokens), bool), labels.copy(), []
    for i in range(len(sets)):
        if not (label[i + 1 :] != label[i]).any():
            continue
        own = tokens[starts[i] : starts[i] + sizes[i]]
        known[own] = True
        common = np.add.reduceat(known[tokens[starts[i] :]], starts[i:] - starts[i], dtype=np.int64)
        known[own] = False
        linked = 100 * common >= percent * (sizes[i:] + sizes[i] - common)
        for j in (np.flatnonzero(linked) + i).tolist():
            if label[j] != label[i]:
                pairs.append((i, j))
                label[label == label[j]] = label[i]
    return np.array(pairs, np.int64).reshape(-1, 2)


def _same_length(sketches: list[bytes]) -> np.ndarray:
    """The sketches as rows of bytes, the longer ones folded to the length of the shortest."""
    size = min(map(len, sketches))
    rows = np.empty((len(sketches), size), np.uint8)
    for row, sketch in zip(rows, sketches):
        row[:] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, size), axis=0)
    return rows


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) linked by a Jaccard similarity of `percent` or more of their shingle sets.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group. Words are what white space parts, in lower case (A-Z only). A text of
    fewer than `width` words is one shingle; null and wordless texts have none
    and stay alone. Repeated rows link with each other. Shingles and sets are
    compared by 64-bit hashes.
    """
    found = SimilarTexts(docs, width, percent).components()
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, that with the smallest doc_id; ids must be unique."""
    gone = similar_documents(docs, width, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")
