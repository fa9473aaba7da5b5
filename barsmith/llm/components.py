"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from barsmith.plans.joins import lookup_join
from barsmith.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for every node except the root of each component.

    The root is the smallest node in a component and serves as its ``component_id``. The first two
    columns of ``input_edges`` are the edge endpoints.

    A node's parent is its smallest neighbour. Each iteration redirects the node's parent edge to
    its grandparent (pointer jumping) and moves its other edges to the parent. Paths shrink
    geometrically and the edge count never grows. Every iteration is materialised to shared storage,
    so losing an executor recomputes at most one iteration.
    """
    edges = _orient_edges(
        input_edges, col(input_edges.columns[0]), col(input_edges.columns[1]), lit(True)
    )
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        target_parents = parents.select(
            col("node").alias("target"), col("parent").alias("beyond")
        )
        joined = lookup_join(edges, target_parents, ["target"], "left").join(
            parents, "node"
        )
        is_parent_edge = col("target") == col("parent")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        moved = ~is_parent_edge | col("beyond").isNotNull()
        edges = _orient_edges(joined, new_src, coalesce("beyond", "target"), moved)
    return edges.select(
        col("node").alias("doc_id"), col("target").alias("component_id")
    )


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping duplicates and self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("target")
    edges = df.where(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))
    return materialize(edges, "edges")
