"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.stored import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every node beside the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked with) from links ``a``, ``b``.

    Stars are joined in turns: first every node hands its larger neighbours to
    its smallest one, then every node links its smaller neighbours with the
    smallest of them.  The number of turns grows with the logarithm of the
    longest chain, and no node's neighbours are ever gathered in one place.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        smaller = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = _to_smallest(smaller)
        small = smaller.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(
            small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links"
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now
