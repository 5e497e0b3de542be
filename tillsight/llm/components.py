"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in an edge list to its ``root``, the smallest node in its component.

    A node's parent is the smallest of its lower-valued neighbours. Each iteration points every node at its
    grandparent and moves its other edges to the parents, until every component is a star graph. The edge count
    never grows, long paths halve in each iteration, and the centre of a large star is salted like any hot key.
    """
    edges = _materialise_edges(edges, *map(F.col, edges.columns), moved=F.lit(True))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = lookup(edges, parents, "high", spread_by="low")
        joined = lookup(
            joined,
            parents.toDF("low", "low_parent"),
            "low",
            spread_by="high",
            keys_like=edges,
        )
        is_parent_edge = F.col("low") == F.col("parent")
        edges = _materialise_edges(
            joined,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("low_parent", "low"),
            moved=~is_parent_edge | F.col("low_parent").isNotNull(),
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _materialise_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return materialize(
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(moved).alias("moved"))
    )
