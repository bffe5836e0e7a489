"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases
the edge count, converges in a polylogarithmic number of rounds, and never collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.scaling import skew_safe_join, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the undirected graph given by the two-column edge list ``edges``.

    The component ID is its smallest node, which is omitted from the output rows. Self-loops and edges with a
    null endpoint are ignored. Each round is materialized to the shared directory.
    """
    valid_edges = edges.toDF("one", "other").where(F.col("one") != F.col("other"))
    parent_edges = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    parent_edges = stored(parent_edges.distinct(), "links")
    while not _is_star_forest(parent_edges):
        parent_edges = stored(_small_star(parent_edges).distinct(), "links")
        parent_edges = stored(_large_star(parent_edges).distinct(), "links")
    return parent_edges.withColumnRenamed("parent", "component")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return skew_safe_join(edges, _min_parents(edges), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return skew_safe_join(edges, grandparents, "parent").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return (
        node_stats.where((F.col("is_child") == 1) & (F.col("links") > 1)).count() == 0
    )
