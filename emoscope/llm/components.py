"""Connected components of a large graph by alternating stars.

Each round hangs every node's larger neighbours on its smallest one (large
star), then every node and its smaller neighbours on the smallest of those
(small star). The edges end up as stars around the smallest node of each
component, after a number of rounds that grows with the logarithm of the
graph's size. All state is in written tables; only a count and a hash of the
edges reach the driver, to see that a round changed nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emoscope.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("least")))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` have v < u."""
    least = materialize(edges.groupBy("u").agg(F.min("v").alias("least")))
    moved = edges.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v) but the smallest of each component.

    ``component`` is the smallest node reachable. Nodes are longs; edges may
    repeat and have either direction; loops are ignored.
    """
    edges = materialize(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before, now = None, _state(edges)
    while now != before:
        larger = materialize(_large_star(edges).distinct())
        edges = materialize(_small_star(larger).distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
