"""Graph algorithms over recipes, with directed edges from ``product_key`` to ``component_key``.

Every algorithm iterates until convergence, with no depth limit. Each iteration is materialized to
shared storage, so query plans do not grow and a lost executor costs at most one iteration.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    lookup,
    flag_key_exists,
    anti_join_history,
    semi_join,
    union_all,
)
from orderloom.operators.work_order_lines import recipe_lines
from orderloom.sources.scratch import AppendOnlyTable, materialize

PRODUCT = "product_key"
COMPONENT = "component_key"


class TopologicalLayers(NamedTuple):
    """Edge layers in topological order (``ordered``) and edges blocked by a cycle (``stuck``)."""

    ordered: list[DataFrame]
    stuck: DataFrame


def build_recipe_edges(recipes: DataFrame) -> DataFrame:
    """Return the distinct product-to-component edges, ignoring quantities."""
    return (
        recipe_lines(recipes)
        .filter(F.isnotnull(COMPONENT))
        .select(PRODUCT, COMPONENT)
        .distinct()
    )


def compute_topological_layers(
    edges: DataFrame, src: str, dst: str
) -> TopologicalLayers:
    """Build layers by repeatedly removing edges whose ``src`` node has no incoming edges."""
    layers = []
    while True:
        blocked_nodes = edges.select(
            F.col(dst).alias(src), F.lit(False).alias("ready")
        ).distinct()
        flagged = materialize(lookup(edges, blocked_nodes, src).fillna(True, "ready"))
        ready = flagged.filter("ready").drop("ready")
        if ready.isEmpty():
            return TopologicalLayers(layers, edges)
        layers.append(ready)
        edges = flagged.filter("NOT ready").drop("ready")


def compute_planning_levels(edges: DataFrame) -> DataFrame:
    """Return each component's maximum depth, or null if it is in or downstream of a cycle."""
    layers = compute_topological_layers(edges, PRODUCT, COMPONENT)
    depths = union_all(
        layer.select(COMPONENT, F.lit(depth).cast("int").alias("depth"))
        for depth, layer in [(None, layers.stuck), *enumerate(layers.ordered, 1)]
    )
    level = F.when(F.bool_and(F.isnotnull("depth")), F.max("depth"))
    return depths.groupBy(COMPONENT).agg(level.alias("plan_level"))


def compute_raw_materials(edges: DataFrame) -> DataFrame:
    """Compute raw material quantities per unit of each product, using each edge's ``factor``.

    Products are processed bottom-up and reuse their components' totals, so paths are counted
    without being enumerated. Products that depend on a cycle are excluded. The path count is null
    if it overflows 64 bits.
    """
    products = edges.select(F.col(PRODUCT).alias(COMPONENT))
    edges = flag_key_exists(edges, products, COMPONENT, "is_made")
    totals = None
    while True:
        blocked = semi_join(
            edges, edges.select(F.col(PRODUCT).alias(COMPONENT)), COMPONENT
        )
        flagged = materialize(flag_key_exists(edges, blocked, PRODUCT, "waits"))
        ready = flagged.filter("NOT waits")
        edges = flagged.filter("waits").drop("waits")
        if totals is None:
            totals = AppendOnlyTable(_aggregate_materials(ready, None))
        elif ready.isEmpty():
            return totals.rows
        else:
            totals.add(_aggregate_materials(ready, totals.rows))


def _aggregate_materials(edges: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Aggregate materials per product from all its edges and its manufactured component totals."""
    paths = edges.filter("NOT is_made").selectExpr(
        PRODUCT,
        f"{COMPONENT} AS material_key",
        "factor AS qty",
        "1L AS paths",
        "1 AS depth",
    )
    if totals is not None:
        component_totals = totals.withColumnRenamed(PRODUCT, COMPONENT)
        indirect_paths = lookup(
            edges.filter("is_made"), component_totals, COMPONENT, "inner"
        ).selectExpr(
            PRODUCT, "material_key", "factor * qty_per_unit", "paths", "max_depth + 1"
        )
        paths = paths.union(indirect_paths)
    return paths.groupBy(PRODUCT, "material_key").agg(
        F.sum("qty").alias("qty_per_unit"),
        F.when(F.bool_and(F.isnotnull("paths")), F.try_sum("paths")).alias("paths"),
        F.max("depth").alias("max_depth"),
    )


def find_dependents(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Find each component's transitive dependents, excluding itself, by breadth-first search.

    ``depth`` is the shortest path length. Each iteration writes only newly discovered pairs.
    """
    pair_key = [COMPONENT, PRODUCT]
    is_not_self = F.col(COMPONENT) != F.col(PRODUCT)
    reverse_edges = edges.select(F.col(COMPONENT).alias("via"), PRODUCT)
    direct_dependents = semi_join(edges, components, COMPONENT).filter(is_not_self)
    visited = AppendOnlyTable(
        direct_dependents.select(*pair_key, F.lit(1).alias("depth"))
    )
    for depth in count(2):
        if visited.newest.isEmpty():
            return visited.rows
        candidates = lookup(
            visited.newest.withColumnRenamed(PRODUCT, "via"),
            reverse_edges,
            "via",
            "inner",
        )
        frontier = anti_join_history(
            candidates.filter(is_not_self).select(pair_key).distinct(),
            visited.rows,
            pair_key,
        )
        visited.add(frontier.withColumn("depth", F.lit(depth)))


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Find strongly connected components (SCCs) as ``item_key`` and ``group_key`` pairs.

    Each node is labelled with its minimum ancestor and descendant. If they match, that label is
    the smallest key in the node's SCC and becomes its ``group_key``. Edges between nodes with
    different label pairs belong to no SCC, so they are dropped and the remaining subgraphs are
    searched again. Single-node SCCs may only connect cycles without being part of one.
    """
    sccs = [
        edges.limit(0).selectExpr(f"{PRODUCT} AS item_key", f"{PRODUCT} AS group_key")
    ]
    while (edges := _prune_dangling_edges(edges)) is not None:
        labels = _find_min_ancestor_and_descendant(edges)
        sccs.append(
            labels.filter("above = below").selectExpr("item_key", "above AS group_key")
        )
        unassigned = labels.filter("above != below")
        src_labels = unassigned.withColumnRenamed("item_key", PRODUCT)
        labelled = lookup(edges, src_labels, PRODUCT, "inner")
        dst_labels = unassigned.withColumnRenamed("item_key", COMPONENT)
        edges = semi_join(labelled, dst_labels, [COMPONENT, "above", "below"]).select(
            PRODUCT, COMPONENT
        )
        edges = materialize(edges)
    return union_all(sccs)


def find_codes_in_cycles(edges: DataFrame) -> DataFrame:
    """Return item codes that are part of a cycle, with their SCC, its size and a self-loop flag."""
    members = find_strongly_connected_components(edges)
    sizes = members.groupBy("group_key").agg(F.count("*").alias("group_size"))
    self_loops = edges.filter(F.col(PRODUCT) == F.col(COMPONENT)).selectExpr(
        f"{PRODUCT} AS item_key", "true AS lists_itself"
    )
    return (
        lookup(lookup(members, sizes, "group_key"), self_loops, "item_key")
        .fillna(False, "lists_itself")
        .filter("group_size > 1 OR lists_itself")
        .select("item_key", "group_key", "group_size", "lists_itself")
    )


def _prune_dangling_edges(edges: DataFrame) -> DataFrame | None:
    """Repeatedly drop edges lacking a predecessor or successor. Return None if no edges remain."""
    previous_count = None
    while True:
        with_predecessor = semi_join(
            edges, edges.select(F.col(COMPONENT).alias(PRODUCT)), PRODUCT
        )
        pruned = semi_join(
            with_predecessor, edges.select(F.col(PRODUCT).alias(COMPONENT)), COMPONENT
        )
        edges = materialize(pruned)
        edge_count = edges.count()
        if edge_count in (0, previous_count):
            return edges if edge_count else None
        previous_count = edge_count


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Find each node's minimum ancestor and descendant, including itself, by label propagation."""
    bidirectional = edges.selectExpr(
        "true AS down", f"{PRODUCT} AS source", f"{COMPONENT} AS item_key"
    )
    bidirectional = bidirectional.unionByName(
        edges.selectExpr(
            "false AS down", f"{COMPONENT} AS source", f"{PRODUCT} AS item_key"
        )
    )
    labels = bidirectional.selectExpr(
        "down", "item_key", "item_key AS label"
    ).distinct()
    converged = False
    while not converged:
        # Pointer jumping: each node also reads its label's label to converge faster on long cycles.
        augmented_edges = bidirectional.unionByName(
            labels.selectExpr("down", "label AS source", "item_key")
        )
        src_labels = labels.selectExpr("down", "item_key AS source", "label")
        candidates = lookup(augmented_edges, src_labels, ["down", "source"], "inner")
        updated_labels = (
            labels.selectExpr("down", "item_key", "label", "label AS own")
            .unionByName(
                candidates.selectExpr("down", "item_key", "label", "NULL AS own")
            )
            .groupBy("down", "item_key")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("own")).alias("changed"),
            )
        )
        labels = materialize(updated_labels)
        converged = labels.filter("changed").isEmpty()
    return labels.groupBy("item_key").agg(
        F.max_by("label", "down").alias("above"),
        F.min_by("label", "down").alias("below"),
    )
