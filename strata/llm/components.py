"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node
    of ``edges`` (``a``, ``b``: longs).

    Each pass links the neighbours of a node to the smallest among them, first
    those above the node, then those below it; the graph shrinks to stars in a
    few passes.  Minima are aggregated before the shuffle and joined back, so a
    node with very many neighbours is never one task's list.  Passes are cut
    from their lineage by tables in the shared checkpoint folder.
    """

    def link(pairs: DataFrame, up: bool) -> DataFrame:
        near = pairs.groupBy("a").agg(F.min("b").alias("low"))
        near = near.select("a", F.least("a", "low").alias("low"))
        joined = pairs.join(near, "a")
        if up:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return joined.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    downward = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = materialize(downward(edges).distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.union(pairs.select("b", "a"))
        pairs = materialize(link(downward(link(both, True)), False), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
