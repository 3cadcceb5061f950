"""Connected components for distributed graphs of any size and for small in-memory graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyloom.operators.joins import left_join
from tidyloom.runtime import materialize, materialize_with_metrics, release


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. Uses the alternating large-star and small-star steps of
    Kiveris et al. (2014), which converge in a number of iterations roughly logarithmic in the graph's size. Each
    step is an aggregation and a join, so a node's adjacency list is never collected in one place.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS component"
        ).distinct(),
        "edges",
    )
    while True:
        reversed_edges = edges.selectExpr("component AS node", "node AS neighbour")
        by_node = (
            edges.withColumnRenamed("component", "neighbour")
            .unionByName(reversed_edges)
            .groupBy("node")
        )
        min_neighbours, metrics = materialize_with_metrics(
            by_node.agg(
                F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
            ).filter("smallest < node"),
            "neighbours",
            F.count_if(F.col("degree") > 1).alias("unsettled"),
        )
        if not metrics["unsettled"]:
            release(min_neighbours)
            return edges
        # Relink to each node's smallest neighbour: first its larger neighbours (large-star),
        # then the node itself and its smaller neighbours (small-star).
        large_star = left_join(
            reversed_edges, min_neighbours, ["node"], right_may_be_skewed=False
        ).selectExpr("neighbour AS node", "coalesce(smallest, node) AS target")
        min_targets = materialize(
            large_star.groupBy("node").agg(F.min("target").alias("component")), "lowest"
        )
        small_star = left_join(
            large_star, min_targets, ["node"], right_may_be_skewed=False
        ).selectExpr("if(target = component, node, target) AS node", "component")
        edges, previous_edges = materialize(small_star.distinct(), "edges"), edges
        release(previous_edges, min_neighbours, min_targets)


def with_component(
    df: DataFrame,
    components: DataFrame,
    node_column: str,
    output_column: str = "component",
) -> DataFrame:
    """Add the component id of the node in ``node_column``. An isolated node is its own component."""
    labelled = left_join(
        df,
        components.toDF(node_column, output_column),
        [node_column],
        right_may_be_skewed=False,
    )
    return labelled.withColumn(output_column, F.coalesce(output_column, node_column))


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``n_nodes`` - 1, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
