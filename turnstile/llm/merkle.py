"""A Merkle manifest of a dataset: one digest that fixes every row, and short proofs that a row belongs to it.

The rows of each group (a source, say) are the leaves of a tree in which every 16
consecutive nodes have one parent; the roots of all groups, in order, are the leaves
of one more tree. Trees are stored in blocks of at most 4,096 leaves. A block keeps
its nodes in van Emde Boas order: the upper half of its levels first, then each
subtree below, and each of these split at half height again. So the nodes of a path
lie close together at every scale, and `address` alone finds a node, in building as
in reading. The roots of a tree's blocks are the leaves of its next blocks.

A block has a bounded size and is built in one task. Neither a large group nor
many small ones pass through one task or Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.components import stored

ARITY = 16

#: Levels of parents in a block, and the most leaves that it has.
HEIGHT = 3
LEAVES = ARITY**HEIGHT

#: Characters of a digest in hex.
DIGEST = 64


def row_digest(*columns: Column) -> Column:
    """SHA-256 in hex of a row: each value with its length in bytes before it, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


# --- one block ------------------------------------------------------------------------------


def tree_size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (ARITY**levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes `index` of a level stand in the van Emde Boas order of a tree; depth 0 is the root."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = ARITY ** (depth - upper)
    return tree_size(upper) + index // width * tree_size(levels - upper) + address(levels - upper, depth - upper, index % width)


def _widths(leaves: int, height: int) -> list[int]:
    """Nodes on each level, root first."""
    widths = [leaves]
    for _ in range(height):
        widths.append(-(-widths[-1] // ARITY))
    return widths[::-1]


def _read(nodes: np.ndarray, height: int, depth: int, first: int, last: int) -> str:
    """The digests first to last (exclusive) of a level, one after another."""
    return nodes[address(height + 1, depth, np.arange(first, last))].tobytes().decode()


def build_block(leaves: list[str], height: int) -> np.ndarray:
    """All nodes over the leaves in van Emde Boas order; places without a node hold zeros, but none stand at the end."""
    widths = _widths(len(leaves), height)
    nodes = np.full(tree_size(height + 1), b"0" * DIGEST, f"S{DIGEST}")
    nodes[address(height + 1, height, np.arange(len(leaves)))] = leaves
    for depth in range(height - 1, -1, -1):
        runs = [_read(nodes, height, depth + 1, at, min(at + ARITY, widths[depth + 1])) for at in range(0, widths[depth + 1], ARITY)]
        nodes[address(height + 1, depth, np.arange(len(runs)))] = [sha256(r.encode()).hexdigest() for r in runs]
    last = max(int(address(height + 1, d, np.array([w - 1]))[0]) for d, w in enumerate(widths))
    return nodes[: last + 1]


def block_siblings(nodes: np.ndarray, leaves: int, height: int) -> list[list[tuple[int, str]]]:
    """For each leaf, from its own level up: its place in its run and the digests of the run's other nodes."""
    trails: list[list[tuple[int, str]]] = [[]]
    for depth, width in enumerate(_widths(leaves, height)[1:], 1):
        below = []
        for parent, trail in enumerate(trails):
            run = _read(nodes, height, depth, parent * ARITY, min(parent * ARITY + ARITY, width))
            for slot in range(len(run) // DIGEST):
                below.append([(slot, run[: slot * DIGEST] + run[(slot + 1) * DIGEST :]), *trail])
        trails = below
    return trails


def fold(digest: str, trail: list[tuple[int, str]]) -> str:
    """The root that follows from a leaf's digest and its siblings."""
    for slot, others in trail:
        at = slot * DIGEST
        digest = sha256((others[:at] + digest + others[at:]).encode()).hexdigest()
    return digest


# --- whole trees ----------------------------------------------------------------------------


def place_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's tree (the number of its group in ascending order), its position there and the tree's leaves.

    Rows are sorted over all partitions; only one count per partition and group is
    added up, so a group of any size stays spread.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    in_slice = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    kept = stored(ranged.withColumns({"slice": F.spark_partition_id(), "at": in_slice}), "leaves")
    runs = kept.groupBy("slice", group).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    groups = runs.groupBy(group).agg(F.min(F.struct("slice", "first")).alias("start"), F.sum("rows").alias("leaves"))
    # One row for each partition of the sort.
    slices = groups.groupBy("start.slice").agg(F.count("*").alias("groups"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("slice", F.coalesce(F.sum("groups").over(earlier), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("slice").orderBy("start.first")) - 1
    trees = groups.withColumn("slice", F.col("start.slice")).join(slices, "slice")
    trees = trees.select(F.col(group).alias("of"), "leaves", (F.col("earlier") + number).alias("tree"))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("shift", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
    runs = runs.join(trees, F.col(group).eqNullSafe(F.col("of")))
    runs = runs.select(F.col("slice").alias("in"), "of", "tree", "shift", "leaves")
    placed = kept.join(runs, (F.col("slice") == F.col("in")) & F.col(group).eqNullSafe(F.col("of")))
    return placed.withColumn("position", F.col("at") + F.col("shift")).drop("in", "of", "slice", "at", "shift")


_BLOCK = "tree long, block long, leaves long, width int, height int, nodes binary, root string"
_TRAIL = "tree long, position long, trail array<struct<slot: int, others: string>>"


def _build(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("position")
    total = rows.column("leaves")[0].as_py()
    height = 0
    while height < HEIGHT and ARITY**height < total:
        height += 1
    nodes = build_block(rows.column("digest").to_pylist(), height)
    found = [key[0].as_py(), key[1].as_py(), total, rows.num_rows, height, bytes.fromhex(nodes.tobytes().decode()), nodes[0].decode()]
    names = ["tree", "block", "leaves", "width", "height", "nodes", "root"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string()]
    return pa.table({n: pa.array([v], t) for n, v, t in zip(names, found, types)})


def _block_of(position: str) -> Column:
    return F.floor(F.col(position) / LEAVES).cast("long")


def _whole() -> Column:
    """Whether a block holds all leaves of its tree's level, so that its root is the tree's."""
    return F.col("leaves") <= LEAVES


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The blocks over (tree, position, leaves, digest), then those over the roots of blocks, until each tree has one root."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    levels = []
    while not levels or most > 1:
        grouped = leaves.withColumn("block", _block_of("position")).groupBy("tree", "block")
        levels.append(stored(grouped.applyInArrow(_build, _BLOCK), "merkle"))
        roots, size = levels[-1].where(~_whole()), F.ceil(F.col("leaves") / LEAVES).cast("long")
        leaves = roots.select("tree", F.col("block").alias("position"), size.alias("leaves"), F.col("root").alias("digest"))
        most = -(-most // LEAVES)
    return levels


def _nodes(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw.hex().encode(), f"S{DIGEST}")


def _hand_down(batches):
    """The siblings of every leaf of each block, with those of the block itself after them."""
    for batch in batches:
        for b in batch.to_pylist():
            above = [(t["slot"], t["others"]) for t in b["trail"]]
            trails = block_siblings(_nodes(b["nodes"]), b["width"], b["height"])
            rows = [
                {"tree": b["tree"], "position": b["block"] * LEAVES + i, "trail": [{"slot": s, "others": o} for s, o in t + above]}
                for i, t in enumerate(trails)
            ]
            trail = pa.list_(pa.struct([("slot", pa.int32()), ("others", pa.string())]))
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("tree", pa.int64()), ("position", pa.int64()), ("trail", trail)]))


def _with_trails(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The lowest blocks with the siblings from their roots up; `ends` has those of each tree's root."""
    from_parent = None
    for blocks in reversed(levels):
        found = blocks.join(ends.select("tree", "trail"), "tree").where(_whole())
        if from_parent is not None:
            inner = blocks.where(~_whole()).join(from_parent.withColumnRenamed("position", "block"), ["tree", "block"])
            found = found.unionByName(inner)
        from_parent = found.mapInArrow(_hand_down, _TRAIL)
    return found


@dataclass
class Manifest:
    """Stored blocks of all trees. `rows` are the leaves with tree and position, `root` is the digest of the dataset."""

    rows: DataFrame
    levels: list[DataFrame]
    top: list[DataFrame]
    root: str | None

    def proofs(self, claimed: str) -> DataFrame:
        """For every row: its group's root, the digest of its siblings up to the root, and the root that `claimed` leads to.

        `claimed` names the column with the digest to check, the row's own or another one.
        Columns added: subroot, root, proof_sha256, folded_root.
        """
        spark = self.rows.sparkSession
        start = spark.createDataFrame([(0, [])], "tree long, trail array<struct<slot: int, others: string>>")
        ends = _with_trails(self.top, start).mapInArrow(_hand_down, _TRAIL).select(F.col("position").alias("tree"), "trail")
        subroots = _roots(self.levels)
        blocks = _with_trails(self.levels, ends).join(subroots, "tree").select("tree", "block", "width", "height", "nodes", "trail", "subroot")
        rows = self.rows.withColumn("block", _block_of("position"))
        kept = [f for f in rows.schema.fields if f.name not in ("tree", "block", "position", "leaves")]
        names = [f.name for f in kept]
        root = self.root

        def prove(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            rows = rows.sort_by("position")
            (block,) = blocks.to_pylist()
            above = [(t["slot"], t["others"]) for t in block["trail"]]
            rest = "".join(others for _, others in above)
            trails = block_siblings(_nodes(block["nodes"]), block["width"], block["height"])
            proofs = [sha256(("".join(o for _, o in t) + rest).encode()).hexdigest() for t in trails]
            folded = [fold(fold(d, t), above) for d, t in zip(rows.column(claimed).to_pylist(), trails)]
            same = [pa.array([v] * len(trails), pa.string()) for v in (block["subroot"], root)]
            new = dict(zip(["subroot", "root", "proof_sha256", "folded_root"], [*same, pa.array(proofs), pa.array(folded)]))
            return pa.table({n: rows.column(n) for n in names} | new)

        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "subroot string, root string, proof_sha256 string, folded_root string"])
        return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def _roots(levels: list[DataFrame]) -> DataFrame:
    whole = [b.where(_whole()).select("tree", F.col("root").alias("subroot")) for b in levels]
    found = whole[0]
    for more in whole[1:]:
        found = found.unionByName(more)
    return found


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> Manifest:
    """The manifest of rows with a digest each, in trees by `group` (null first), leaves by `order` and then digest.

    Rows that are equal in all of these are leaves of their own. An empty table
    has no root. Other columns are kept in `Manifest.rows`; they must not be named
    tree, position, leaves, slice, at, first, start, of, in, block or shift.
    """
    placed = place_rows(rows, group, [*order, digest])
    leaves = placed.select("tree", "position", "leaves", F.col(digest).alias("digest"))
    levels = _levels(leaves)
    subroots = _roots(levels)
    count = subroots.count()
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(count).cast("long").alias("leaves"), F.col("subroot").alias("digest"))
    top = _levels(tops)
    root = _roots(top).first()
    return Manifest(placed, levels, top, root["subroot"] if root else None)
