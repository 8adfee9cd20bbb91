"""Finds lines that repeat an earlier line of the corpus, exactly or but for a few edits.

Short lines may differ by a fixed number of characters. Each one is cut into one
segment more than the edits allowed, so that one segment survives any such edits.
Hashes of the segments are joined with hashes of those substrings of other lines
that can be such a segment, and the pairs found are compared as a whole by a
bit-parallel edit distance within a band around the diagonal. Where many lines
share a segment, what remains of them is cut and joined again.

Long lines may differ by a share of their words. An edited word changes no more
runs of `RUN` words than it is part of. So if each line is known by its smallest
run hashes, `COMMON_RUNS` more than the edits can change, then similar lines share
that many. Lines that only have a phrase in common rarely do. Where many lines
share a run, they are compared in blocks by sketches of their words, so that a
common passage doesn't make a row for each two lines that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.blocked import block_pairs, whole_groups
from turnstile.llm.components import stored
from turnstile.llm.line_keys import COMMON_RUNS, LONG_WORDS, WORDS_PER_EDIT, lines, run_keys, segment_keys, word_hashes
from turnstile.llm.text_bytes import Block, blocks, byte_sums, mix, text_column
from turnstile.session import small_batches

#: Characters from which on a line is compared with similar ones; shorter ones are similar by chance, and only repeat equal lines.
LEAST_CHARS = 32

#: Letters whose numbers are compared before the lines are. One edit changes these numbers by 2 in sum at most.
COUNTED_LETTERS = "enathiorsu"

#: Lines with one key from which on they aren't paired by it alone.
MANY_LINES = 32

#: Lines with one run of words that a task compares with each other, and bits in the sketch of a line's words.
BLOCK_LINES, SKETCH_BITS = 4096, 1024

#: Bytes of text that are cut into lines at once. Their sums fit into a processor's cache.
PIECE_BYTES = 1 << 18

#: Lines that a task remembers, so that copies near each other give their keys once.
REMEMBERED = 200_000

#: Line hashes that are sent to all executors at most (about 80 MB); more are joined by a shuffle.
BROADCAST_KEYS = 5_000_000


def letter_counts(line: Column) -> Column:
    """How often the line has each counted letter, modulo 64, in 6 bits each."""
    packed = F.lit(0).cast("long")
    for place, letter in enumerate(COUNTED_LETTERS):
        number = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        packed = packed.bitwiseOR(F.shiftleft(number.bitwiseAND(F.lit(63)).cast("long"), 6 * place))
    return packed


def letters_apart(a: Column, b: Column) -> Column:
    """By how many letters two counts differ at least."""
    apart = F.lit(0).cast("long")
    for place in range(len(COUNTED_LETTERS)):
        one, other = (F.shiftright(x, 6 * place).bitwiseAND(F.lit(63)) for x in (a, b))
        apart = apart + F.least(F.abs(one - other), 64 - F.abs(one - other))
    return apart


def _code_points(line: Column) -> Column:
    return F.transform(F.filter(F.split(line, ""), lambda char: char != ""), F.ascii)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines are at most `edits` (up to 4) insertions, deletions and substitutions apart.

    One long holds the state: for each number of edits, a lane with a bit for each
    diagonal of the band, set if that many edits lead there. Each character of `b`
    moves all lanes and diagonals at once: along a diagonal where the characters
    match, and otherwise into the next lane.
    """
    width = 2 * edits + 1
    lane = width + 1
    every_lane = sum(1 << (lane * e) for e in range(edits + 1))
    band = F.lit(every_lane * ((1 << width) - 1)).cast("long")

    def matches(own: Column, char: Column, at: Column) -> Column:
        same = [F.when(F.get(own, at + (d - edits)) == char, F.lit(every_lane << d)).otherwise(0).cast("long") for d in range(width)]
        return sum(same[1:], same[0])

    def move(state: Column, match: Column) -> Column:
        moved = state.bitwiseAND(match).bitwiseOR(F.shiftleft(state, lane)).bitwiseOR(F.shiftleft(state, lane - 1)).bitwiseAND(band)
        for _ in range(edits):
            moved = moved.bitwiseOR(F.shiftleft(moved, lane + 1).bitwiseAND(band))
        return moved

    # The outer array binds the characters of `a`, so that they are split once and not for each character of `b`.
    points = F.transform(F.array(_code_points(a)), lambda own: F.transform(_code_points(b), lambda char, at: matches(own, char, at)))
    start = sum(1 << (lane * e + edits + i) for e in range(edits + 1) for i in range(e + 1))
    state = F.aggregate(F.flatten(points), F.lit(start).cast("long"), move)
    end = F.char_length(a) - F.char_length(b)
    diagonal = F.least(F.greatest(end, F.lit(-edits)), F.lit(edits)) + (lane * edits + edits)
    return (F.abs(end) <= edits) & (F.getbit(state, diagonal) == 1)


def word_edits(words: Column) -> Column:
    """Word edits that a line of so many words allows."""
    return F.floor(words / WORDS_PER_EDIT).cast("int")


def coded_words(line: Column) -> Column:
    """What a comparison by words needs: two strings with one character for each word, by different hashes, and a bit sketch.

    Each word flips a bit of the sketch, so the sketches of two lines differ in no
    more bits than the lines in words.
    """
    return F.arrow_udf(_coded, "struct<one: string, two: string, words: int, sketch: binary>")(line)


def _coded(texts: pa.Array) -> pa.Array:
    found: list[dict] = []
    for block in blocks(text_column(pa.record_batch([texts], ["text"]), "text"), PIECE_BYTES):
        hashes, first = word_hashes(block.data, byte_sums(block.data), block.offsets[:-1], block.offsets[1:])
        one, two = ((hashes >> np.uint64(shift) & np.uint64(0xFFFFF)).astype("<u4") + np.uint32(0x10000) for shift in (0, 20))
        bit = (hashes >> np.uint64(40)).astype(np.int64) % SKETCH_BITS
        for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
            codes = {name: x[start:end].tobytes().decode("utf-32-le") for name, x in (("one", one), ("two", two))}
            sketch = np.packbits((np.bincount(bit[start:end], minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()
            found.append({**codes, "words": end - start, "sketch": sketch})
    return pa.array(found, pa.struct({"one": pa.string(), "two": pa.string(), "words": pa.int32(), "sketch": pa.binary()}))


def within_word_edits(a: Column, b: Column) -> Column:
    """Whether two lines, given by `coded_words`, are no more word edits apart than the shorter one allows.

    The edit distance of strings counts words, as each is one character. Different
    words rarely have the same character, and hardly ever in both strings.
    """
    edits = word_edits(F.least(a["words"], b["words"]))
    one, two = (F.call_function("levenshtein", a[code], b[code], edits) >= 0 for code in ("one", "two"))
    return one & two


def _by_block(docs: DataFrame, rows: Callable[[pa.RecordBatch, Block], pa.RecordBatch], schema: str) -> DataFrame:
    """The rows that a function makes of each block of texts and the batch's rows that these stand in."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(text_column(batch, "text"), PIECE_BYTES):
                yield rows(batch.slice(block.first, len(block.offsets) - 1), block)

    return docs.mapInArrow(each, schema)


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that isn't empty: doc_id, nth, line_id (a hash of the line) and words."""

    def rows(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
        found = lines(block)
        columns = [pa.array(x) for x in (found.nth.astype(np.int32), found.line_id, found.words.astype(np.int32))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(found.row)), *columns], ["doc_id", "nth", "line_id", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _by_block(docs.select("doc_id", "text"), rows, f"doc_id {kind}, nth int, line_id long, words int")


def _keys(docs: DataFrame, edits: int, long: int) -> DataFrame:
    """Keys (key, line_id) by which similar lines find each other: even ones of short lines, odd ones of long lines."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in blocks(text_column(batch, "text"), PIECE_BYTES):
                found = lines(block)
                _, first = np.unique(found.line_id, return_index=True)
                first = np.sort(first)
                first = first[[x not in seen for x in found.line_id[first].tolist()]] if len(first) else first
                if len(seen) > REMEMBERED:
                    seen.clear()
                seen.update(found.line_id[first].tolist())
                fresh = np.zeros(len(found.line_id), bool)
                fresh[first] = True
                short = np.flatnonzero(fresh & (found.size >= LEAST_CHARS) & (found.words < long + edits))
                by_segment = segment_keys(block.data, found.sums, found.starts[short], found.ends[short], edits)[0]
                by_run, own = run_keys(block.data, found, np.flatnonzero(fresh & (found.words >= long)))
                keys = np.concatenate([by_segment.ravel() & ~np.uint64(1), by_run | np.uint64(1)])
                owners = found.line_id[np.concatenate([np.repeat(short, by_segment.shape[1]), own])]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners)], ["key", "line_id"])

    return docs.select("text").mapInArrow(each, "key long, line_id long")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lines (line_id, line) with the wanted hashes, stored; one row for each hash."""

    def rows(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
        found, data = lines(block), block.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(found.starts.tolist(), found.ends.tolist())]
        return pa.RecordBatch.from_arrays([pa.array(found.line_id), pa.array(texts, pa.string())], ["line_id", "line"])

    wanted = wanted.select("line_id").distinct()
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    found = _by_block(docs.select("text"), rows, "line_id long, line string").join(wanted, "line_id", "left_semi")
    return stored(found.dropDuplicates(["line_id"]), "lines")


def _compared(texts: DataFrame, pairs: DataFrame, *columns: Column) -> DataFrame:
    """Pairs (a, b) of line hashes with the given columns of both lines, as structs of_a and of_b."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("line_id").alias(side), F.struct(*columns).alias(f"of_{side}")), side)
    # Few tasks would do, going by bytes; but each pair takes some work.
    return pairs.repartition("a", "b")


def _shared(keys: DataFrame, first: DataFrame) -> DataFrame:
    """Keys (key, line_id) that several lines have, with each line's first place and its number of words.

    Nearly all keys belong to one line. Sorted rows stream by and are compared with
    their neighbours, so that lines with a common key are never held in memory.
    """

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, marked = np.zeros((2, 0), np.int64), np.zeros(0, bool)
        for batch in batches:
            rows = np.concatenate([rest, [batch.column(c).to_numpy() for c in ("key", "line_id")]], 1)
            found = np.append(marked, np.zeros(batch.num_rows, bool))
            differ = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])
            found[1:] |= differ
            found[:-1] |= differ
            yield pa.RecordBatch.from_arrays([pa.array(x[:-1][found[:-1]]) for x in rows], ["key", "line_id"])
            rest, marked = rows[:, -1:], found[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(x[marked]) for x in rest], ["key", "line_id"])

    found = keys.repartition("key").sortWithinPartitions("key").mapInArrow(several, "key long, line_id long")
    return stored(stored(found, "line-keys").distinct().join(first, "line_id"), "line-keys")


def _pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines with a common key, the earlier one first."""
    other = shared.select("key", F.col("line_id").alias("b"), F.col("place").alias("later"))
    return shared.join(other, "key").where("place < later").select(F.col("line_id").alias("a"), "b")


def _common(shared: DataFrame) -> DataFrame:
    """Keys that more than `MANY_LINES` lines have, stored."""
    return stored(shared.groupBy("key").agg(F.count("*").alias("lines")).where(F.col("lines") > MANY_LINES).select("key"), "common-keys")


def _remainder_keys(texts: DataFrame, common: DataFrame, edits: int) -> DataFrame:
    """Keys (key, line_id) of what lines have besides the substring behind a common key, each made for that key."""

    def rests(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
        starts, ends, data = block.offsets[:-1], block.offsets[1:], block.data.tobytes()
        keys, froms, tos = segment_keys(block.data, byte_sums(block.data), starts, ends, edits)
        left = [data[s:a] + data[b:e] for s, e, own, to in zip(starts.tolist(), ends.tolist(), froms.tolist(), tos.tolist()) for a, b in zip(own, to)]
        owners = batch.column("line_id").take(pa.array(np.repeat(np.arange(len(starts)), keys.shape[1])))
        return pa.RecordBatch.from_arrays([owners, pa.array((keys.ravel() & ~np.uint64(1)).view(np.int64)), pa.array(left, pa.binary()).cast(pa.string())], ["line_id", "key", "text"])

    def again(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
        inner = segment_keys(block.data, byte_sums(block.data), block.offsets[:-1], block.offsets[1:], edits)[0]
        keys = mix(inner ^ mix(batch.column("key").to_numpy().view(np.uint64))[:, None])
        owners = np.repeat(batch.column("line_id").to_numpy(), inner.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(owners)], ["key", "line_id"])

    wanted = texts.join(common.select("line_id"), "line_id", "left_semi").withColumnRenamed("line", "text")
    found = _by_block(wanted, rests, "line_id long, key long, text string")
    return _by_block(found.join(common.select("key", "line_id"), ["key", "line_id"], "left_semi"), again, "key long, line_id long")


def repeats_by_characters(texts: DataFrame, shared: DataFrame, first: DataFrame, edits: int) -> DataFrame:
    """Hashes of the short lines that are at most `edits` characters from an earlier one.

    What two such lines have besides a common segment is no further apart than
    they are. So lines with a segment that many have are only paired if they also
    share a segment of the rest.
    """
    line, many = F.col("line"), _common(shared)
    narrowed = _shared(_remainder_keys(texts, shared.join(many, "key", "left_semi"), edits), first)
    pairs = stored(_pairs(shared.join(many, "key", "left_anti")).union(_pairs(narrowed)).distinct(), "line-pairs")
    compared = _compared(texts, pairs, line, letter_counts(line).alias("letters"))
    compared = compared.where(letters_apart(F.col("of_a.letters"), F.col("of_b.letters")) <= 2 * edits)
    return compared.where(within_edits(F.col("of_a.line"), F.col("of_b.line"), edits)).select(F.col("b").alias("line_id"))


def _alike(rows: DataFrame, nearest: bool) -> DataFrame:
    """Pairs (a, b) of an earlier and an open line with a common key whose words allow a link; or only the nearest one for each b.

    Rows have key, line_id, place, words, sketch and open. Each edit changes two
    words in sum at most, or one if it changes the number of words.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, ["key", "low", "high"]):
            ids, nth, size, is_open, own, low, high = (table.column(c).to_numpy() for c in ("line_id", "nth", "words", "open", "own", "low", "high"))
            order = pc.rank(table.column("doc_id"), "ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64) << 32 | nth
            bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for start, end in groups:
                group = slice(start, end)
                for i in (np.flatnonzero(is_open[group]) + start).tolist():
                    apart = np.abs(size[group] - size[i])
                    most = 2 * (np.minimum(size[group], size[i]) // WORDS_PER_EDIT) - apart
                    other = high[i] if own[i] == low[i] else low[i]
                    near = np.flatnonzero((own[group] == other) & (order[group] < order[i]) & (most >= apart)) + start
                    differ = np.bitwise_count(bits[near] ^ bits[i]).sum(1, dtype=np.int64)
                    kept = differ <= most[near - start]
                    near, differ = near[kept], differ[kept]
                    if nearest and len(near):
                        near, differ = near[[differ.argmin()]], differ[[differ.argmin()]]
                    found.append((ids[near], np.full(len(near), ids[i]), differ))
            columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "differ"])

    rows = rows.select("key", "line_id", "place.doc_id", "place.nth", "words", "sketch", "open")
    found = block_pairs(rows, ["key"], "line_id", BLOCK_LINES).mapInArrow(compare, "a long, b long, differ long")
    if nearest:
        return found.groupBy("b").agg(F.min(F.struct("differ", "a"))["a"].alias("a")).select("a", "b")
    return found.select("a", "b").distinct()


def repeats_by_words(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Hashes of the long lines that are within the allowed word edits of an earlier one.

    Each line is first compared with one line only, of those that are the earliest
    with one of its keys the one with most of them. Then lines with common keys are
    compared with the nearest line that has one. That settles nearly all lines of a
    large group of similar ones, so that only the others meet all earlier lines
    with a key of theirs.
    """
    enough = F.col("count") >= COMMON_RUNS
    own = texts.join(shared.select("line_id"), "line_id", "left_semi")
    coded = stored(own.select("line_id", coded_words(F.col("line")).alias("code")), "lines")

    def settled(pairs: DataFrame) -> DataFrame:
        same = within_word_edits(F.col("of_a.code"), F.col("of_b.code"))
        return stored(_compared(coded, pairs, F.col("code")).where(same).select(F.col("b").alias("line_id")).distinct(), "line-repeats")

    earliest = shared.groupBy("key").agg(F.min(F.struct("place", "line_id")).alias("first"))
    led = shared.join(earliest, "key").where("place > first.place")
    counts = led.groupBy(F.col("line_id").alias("b"), F.col("first.line_id").alias("a")).count().where(enough)
    found = settled(counts.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")))

    many = _common(shared)
    common = stored(shared.join(many, "key", "left_semi"), "line-keys")
    for nearest in (True, False):
        marked = common.join(found.withColumn("done", F.lit(True)), "line_id", "left").withColumn("open", F.col("done").isNull())
        wanted = marked.where("open").select("key").distinct()
        rows = marked.join(wanted, "key", "left_semi").join(coded.select("line_id", "code.sketch"), "line_id")
        found = found.union(settled(_alike(rows, nearest)))

    # Similar lines without a common key that many have share enough of the others.
    rare = shared.join(many, "key", "left_anti")
    later = rare.join(found, "line_id", "left_anti").select("key", F.col("line_id").alias("b"), F.col("place").alias("later"), F.col("words").alias("other"))
    near = (F.col("place") < F.col("later")) & (F.abs(F.col("words") - F.col("other")) <= word_edits(F.least("words", "other")))
    pairs = rare.join(later, "key").where(near).groupBy(F.col("line_id").alias("a"), "b").count().where(enough)
    return found.union(settled(pairs.select("a", "b")))


def repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """Lines of documents (doc_id, text) that repeat an earlier line, exactly or nearly.

    Nearly means at most `edits` character edits away or, if both lines have
    `LONG_WORDS` words or more, one word edit for each `WORDS_PER_EDIT` words of the
    shorter one. Words are what stands between spaces.

    Returns doc_id and `repeated`, the numbers (from 0) of such lines, for the
    documents that have any. Earlier means a smaller doc_id, then a smaller line
    number. Lines of fewer than `LEAST_CHARS` characters only repeat equal ones,
    and empty lines never count. Null and empty texts have no lines. Rows with the same doc_id count as one document.
    """
    with small_batches(docs.sparkSession):
        return _repeated(docs, edits)


def _repeated(docs: DataFrame, edits: int) -> DataFrame:
    occurrences = stored(_lines(docs), "lines").select("line_id", F.struct("doc_id", "nth").alias("place"), "words")
    first = stored(occurrences.groupBy("line_id").agg(F.min("place").alias("place"), F.max("words").alias("words")), "distinct-lines")
    # An edited character changes two words at most, so between long lines the word edits cover the character edits.
    shared = _shared(_keys(docs, edits, max(LONG_WORDS, 2 * edits * WORDS_PER_EDIT)), first)
    by_words = F.col("key").bitwiseAND(F.lit(1)) == 1
    short, long = shared.where(~by_words), shared.where(by_words)
    several = long.groupBy("line_id").count().where(F.col("count") >= COMMON_RUNS).select("line_id")
    long = stored(long.join(several, "line_id", "left_semi"), "line-keys")
    texts = _texts(docs, short.select("line_id").union(long.select("line_id")))
    earlier = repeats_by_characters(texts, short, first, edits).union(repeats_by_words(texts, long))
    earlier = stored(earlier.distinct(), "line-repeats")
    kept = first.select("line_id", F.col("place").alias("first")).join(earlier, "line_id", "left_anti")
    repeated = occurrences.join(kept, "line_id", "left").where("first is null or first <> place")
    return repeated.groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.array_sort(F.collect_set("place.nth")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, edits: int = 2, least_chars: int = 60) -> DataFrame:
    """The documents without their repeated lines of `least_chars` characters or more; those left without any but empty lines go.

    Shorter lines stay: code, lists and dialogue repeat them without being copies.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    joined = rows.join(repeated_lines(docs, edits), "doc_id", "left")
    left = F.filter(F.split("text", "\n"), lambda line, nth: ~F.array_contains("repeated", nth) | (F.char_length(line) < least_chars))
    text = F.when(F.col("repeated").isNull(), F.col("text")).when(F.exists(left, lambda line: line != ""), F.array_join(left, "\n"))
    changed = joined.select("row", "repeated", text.alias("text")).where("repeated is null or text is not null")
    return changed.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
