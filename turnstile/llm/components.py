"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import scratch_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows, written to and read from the shared checkpoint folder, so that no later step computes them again."""
    path = scratch_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's larger (or else smaller) neighbours to the smallest of its neighbourhood.

    Nodes with many neighbours are reduced to their minimum before any shuffle,
    and the join that follows can split them.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = edges.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for all nodes of the edges (a, b) but the smallest ones.

    A node that doesn't occur in the result is its own component. Self-loops,
    repeated edges and either direction are allowed; null ends are left out. The
    number of rounds grows with the logarithm of the graph's size, and each ends
    in a stored table, so that nothing gathers on the driver.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = stored(ends, "components")
    seen = None
    while True:
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
        larger = _stars(state, large=True).distinct()
        state = stored(_stars(larger, large=False).distinct(), "components")
