"""Finds near-duplicate embeddings by exact cosine similarity inside cells of a spherical k-means."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.blocked import block_pairs, whole_groups
from turnstile.llm.components import connected_components, stored

#: Vectors that the cells are fitted to, about. All vectors are assigned and compared.
FIT_VECTORS = 20_000

#: Vectors per cell aimed at, the most cells, and vectors of a group that one task compares with each other.
CELL_VECTORS, MOST_CELLS, BLOCK_VECTORS = 1024, 1024, 1024

#: How far a partner may lie towards another cell, in standard deviations of a difference of random direction.
SPREAD = 3.0


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors; the start is spread over the vectors in their given order."""
    centroids = units[np.linspace(0, len(units) - 1, cells).astype(np.int64)]
    for _ in range(rounds):
        own = (units @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def cell_memberships(units: np.ndarray, centroids: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector, cell, and whether it is the vector's own, for each cell in which a partner is likely to be at home.

    Unit vectors of that cosine are at most r = sqrt(2 - 2 cosine) apart. If a
    partner of x is nearer to centroid c than to x's own centroid o, then
    x.c >= x.o - s |c - o|, where s is the part of their difference that lies along
    c - o: r at most, and rarely above `SPREAD` r / sqrt(d) in d dimensions.
    """
    near = units @ centroids.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    reach = math.sqrt(2 - 2 * cosine) * min(1, SPREAD / math.sqrt(units.shape[1]))
    vector, cell = np.nonzero(near >= near[np.arange(len(units)), own][:, None] - reach * apart[own] - 1e-9)
    return vector, cell, own[vector] == cell


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each node of an adjacency matrix the smallest node of its component."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(np.where(linked, label, len(linked)).min(1, initial=len(linked)), label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _units(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of the same label with at least this cosine.

    Returns one row per vector: vec_id; n_links, the other vectors linked
    directly; component_id, the smallest vec_id that links lead to; and kept,
    whether it is that one. A vector without label, and one that is null, empty,
    zero or holds null or non-finite numbers, has no links. Repeated rows are
    linked copies. Vectors of different lengths aren't compared.

    Identical vectors are compared once. A vector also visits other cells where a
    partner is likely to lie, so few links are missed, and none in up to nine
    dimensions. Large cells are compared in blocks,
    and a task returns a count per vector and edges of a forest, not all links.
    """
    good = F.col("label").isNotNull() & (F.size("embedding") > 0)
    good &= ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good &= F.exists("embedding", lambda x: x != 0)
    key = F.when(good, F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "label", "embedding").withColumn("key", key)
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")
    )
    distinct = stored(distinct.withColumn("length", F.size("embedding")), "vectors")

    lengths = distinct.groupBy("length").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    size, number = (lengths["length"], lengths["n"]) if lengths else (1, 0)
    part = min(1.0, FIT_VECTORS / max(number, 1))
    sample = distinct.where((F.col("length") == size) & (F.pmod("key", F.lit(1 << 20)) < part * (1 << 20)))
    sample = sample.orderBy("key").select("embedding").toArrow().column("embedding").combine_chunks()
    cells = min(MOST_CELLS, -(-number // CELL_VECTORS), len(sample))
    centroids = spherical_kmeans(_units(sample, size), cells) if cells else np.zeros((1, size))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                units = _units(own.column("embedding"), length)
                middles = centroids if length == size else np.zeros((1, length))
                vector, cell, home = cell_memberships(units, middles, cosine)
                own = own.take(pa.array(vector))
                columns = [own.column(c) for c in ("key", "label", "length", "copies")]
                unit = pa.array([x.tobytes() for x in units[vector]], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cell), pa.array(home), unit], ["key", "label", "length", "copies", "cell", "home", "unit"])

    label = vectors.schema["label"].dataType.simpleString()
    placed = distinct.mapInArrow(assign, f"key long, label {label}, length int, copies long, cell long, home boolean, unit binary")
    groups = [F.xxhash64("label").alias("label"), "length", "cell", "key", "copies", "home", "unit"]
    blocks = block_pairs(placed.select(*groups), ["label", "length", "cell"], "key", BLOCK_VECTORS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ranges in whole_groups(batches, ["label", "length", "cell", "low", "high"]):
            for start, end in ranges:
                group = table.slice(start, end - start)
                key, copies, home, own, low, high = (group.column(c).to_numpy() for c in ("key", "copies", "home", "own", "low", "high"))
                units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(end - start, -1)
                linked = units @ units.T >= cosine
                np.fill_diagonal(linked, False)
                if low[0] != high[0]:
                    linked &= own[:, None] != own
                links = np.where(home, linked @ copies, 0)
                some = np.flatnonzero(linked.any(1))
                least = some[smallest_reachable(linked[np.ix_(some, some)])]
                columns = [pa.array(key[some]), pa.array(key[least]), pa.array(links[some])]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links"])

    found = stored(blocks.mapInArrow(compare, "a long, b long, links long"), "links")
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "key")
    known = distinct.select("key", F.col("copies") - 1).join(links, "key", "left").join(groups, "key", "left")
    known = known.toDF("key", "copies", "links", "component")
    known = known.select("key", (F.col("copies") + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "key").alias("component"))
    joined = rows.select("vec_id", "key").join(known, "key", "left")
    least = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return joined.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
