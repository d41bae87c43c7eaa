"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Each step is a per-node min aggregation and a join, so no task holds a node's adjacency list in
memory. Even a path graph converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tables import checkpoint_table
from orderloom.operators.joins import lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with two id columns.

    Returns ``doc_id`` and ``component_id``, the lowest id in its component. Isolated nodes and the
    lowest id of each component have no output row.
    """
    endpoints = F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias(
        "low"
    )
    edges = checkpoint_table(
        pairs.select(*endpoints).filter("high != low").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = checkpoint_table(_small_star(_large_star(edges)), "edges")
    return edges.toDF("doc_id", "component_id")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the lowest id in its neighbourhood."""
    joined = lookup(edges, _get_min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the lowest id in its neighbourhood."""
    joined = lookup(edges, _get_min_neighbours(edges, "high"), "high")
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower-id neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
