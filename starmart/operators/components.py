"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond"."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import sum_measures
from starmart.sources.scratch import materialize


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, shared_cols: Sequence[str]
) -> DataFrame:
    """Build ``(node, parent)`` edges connecting nodes with equal values in ``shared_cols``.

    Each node links only to the minimum node in its group, so a group of n yields n - 1 edges.
    """
    members = materialize(
        df.select(F.col(node_col).alias("node"), *shared_cols).distinct()
    )
    groups = members.groupBy(*shared_cols).agg(
        F.min("node").alias("parent"), F.count("*").alias("size")
    )
    edges = members.join(groups.filter("size > 1"), list(shared_cols)).select(
        "node", "parent"
    )
    return edges.filter("node != parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component, as ``(node, parent)``.

    ``edges`` must have two columns. A component's minimum node has no row of its own. Large-star
    and small-star steps alternate until the graph is a star forest; the number of iterations is
    roughly logarithmic in the longest path. Neither step increases the edge count, and each
    iteration is materialized.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    graph = materialize(directed_edges.filter("node != parent").distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph


def _min_parents(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    grandparents = _min_parents(graph).withColumnRenamed("node", "parent")
    joined = graph.join(grandparents, "parent", "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = graph.join(_min_parents(graph), "node")
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = graph.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (vertex, parents, children)"
    )
    degrees = sum_measures(endpoints, ["vertex"], ["parents", "children"])
    return degrees.filter("parents > 1 OR (parents = 1 AND children > 0)").isEmpty()
