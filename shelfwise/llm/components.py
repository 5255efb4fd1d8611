"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import written


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with `least`, the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u").withColumn("least", F.least("u", "least"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one, and no larger ones."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up")).unionAll(edges.select("v", F.lit(0)))
    roles = ends.groupBy("id").agg(F.sum("up").alias("smaller"), F.count("*").alias("all"))
    return roles.where("smaller > 0 AND all > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: (id, component_id), from pairs (a, b).

    Edges are moved in turn to the smallest neighbour on either side until every component is a star
    around its smallest id. The rounds grow with the logarithm of the largest component's size. A
    node's edges are never gathered in one place; its neighbours' minimum is aggregated and joined back.
    """
    edges = written(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _neighbour_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _neighbour_minimum(large.where("u != v").distinct())
        moved = small.select("v", "least").union(small.select("u", "least")).toDF("u", "v")
        edges = written(moved.where("u != v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )
