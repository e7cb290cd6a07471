"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.sources.storage import checkpointed


def _to_least(edges: DataFrame, own: bool) -> DataFrame:
    """Link the neighbours of every node to its least neighbour (or itself)."""
    least = edges.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
    linked = edges.join(least, F.col("u") == F.col("w"))
    if own:
        return linked.where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
    return linked.select("v", "m").union(least.select("w", "m")).toDF("u", "v")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u, v); a component is its least node.

    Edges are turned towards ever smaller nodes until each component is a
    star. No step gathers the neighbours of a node. Edges from a node to itself
    are left out.
    """
    edges = checkpointed(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct())
    seen = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 2**40)).first()) != seen:
        seen = now
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        large = _to_least(both, True).where("u > v").distinct()
        edges = checkpointed(_to_least(large, False).where("u > v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
