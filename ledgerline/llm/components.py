"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of the edges (``a``, ``b``).

    Every node is linked to the smallest node it knows, in turn for its larger
    and its smaller neighbours, until nothing changes; the steps grow with the
    logarithm of a chain's length, and a node's neighbours are never gathered
    in one place, only their minimum is."""
    checkpoint_root(edges.sparkSession)

    def link(pairs: DataFrame, both_ways: bool) -> DataFrame:
        """Per node the smallest neighbour; its other neighbours point there."""
        if both_ways:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        linked = pairs.join(least, "a")
        moved = linked.where("b > a" if both_ways else "b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        if not both_ways:
            moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
        return moved.where("a != b").distinct()

    # Each pair leads from the larger node to the smaller one.
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        pairs = link(link(pairs, True), False).checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
                         .unionByName(pairs.select(F.col("b").alias("node"),
                                                   F.col("b").alias("component")).distinct()))
        state = now
