"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked documents start out evenly distributed. Each pass proposes moving a document to the shard
that holds most of its neighbours, and approves moves subject to shard capacity (following Ugander
and Backstrom, 2013). Unlinked documents are then assigned to even out the shard sizes.

Documents are only processed in joins and aggregations. The driver collects byte totals per hash
bucket of documents (a ``lot``), and the number of buckets depends only on the number of shards.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm.columns import long_array_literal
from orderloom.llm.tables import checkpoint_table
from orderloom.operators.joins import anti_join, lookup, semi_join
from orderloom.operators.ordered import RunningSum, scan

_BUCKETS_PER_SHARD = 256
_NUM_MOVE_BUCKETS = 1 << 14


def build_group_edges(docs: DataFrame, group_key: Column) -> DataFrame:
    """Build edges from each document to the minimum id in its group. Null groups are ignored."""
    members = docs.select("doc_id", group_key.alias("group")).dropna()
    min_ids = members.groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return (
        lookup(members, min_ids, "group")
        .filter("doc_id != lowest")
        .select("doc_id", "lowest")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    slack: float = 0.01,
    max_passes: int = 12,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``size``) a ``shard`` and a ``slot`` within it.

    ``links`` is an edge list with two id columns. No move takes a shard more than ``slack`` above
    the mean size, so a group too large for one shard is split. Propagation stops on convergence or
    after ``max_passes``. Slots are contiguous from 0, in id order.

    A null size counts as 0. Rows that share an id, including null, are assigned as one document but
    get separate slots. Edges are deduplicated; self-loops and edges to null or unknown ids are
    ignored. Existing ``shard`` and ``slot`` columns are replaced. Empty input yields no rows.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("Need shards >= 1 and slack >= 0")
    size = F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("size")
    nodes = checkpoint_table(docs.groupBy("doc_id").agg(size), "nodes")
    symmetric_edges = links.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    edges = checkpoint_table(
        symmetric_edges.filter("doc_id != neighbour").distinct(), "links"
    )
    capacity = (nodes.agg(F.sum("size")).first()[0] or 0) / num_shards * (1 + slack)

    linked, loads = _balance_shards(semi_join(nodes, edges, "doc_id"), [0] * num_shards)
    linked = checkpoint_table(linked, "placed")
    full_shards = set()
    for pass_index in range(max_passes):
        moves = _select_moves(linked, edges, full_shards, pass_index, num_shards)
        totals = F.sum("size").alias("size"), F.sum("gain").alias("gain")
        move_buckets = moves.groupBy("lot", "shard", "target").agg(*totals).collect()
        approved_ids, loads = approve_moves(move_buckets, loads, capacity)
        rejected_targets = {
            bucket["target"]
            for bucket in move_buckets
            if bucket["lot"] not in approved_ids
        }
        if not approved_ids and rejected_targets <= full_shards:
            break
        linked = checkpoint_table(_apply_moves(linked, moves, approved_ids), "placed")
        full_shards = full_shards | rejected_targets
    unlinked, _ = _balance_shards(anti_join(nodes, edges, "doc_id"), loads)
    return _with_slots(docs, linked.unionByName(unlinked))


def approve_moves(
    move_buckets: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[set[int], list[int]]:
    """Return the ids of the buckets approved to move and the resulting shard loads.

    All moves start out approved, so full shards can swap buckets. An overloaded shard then rejects
    the buckets with the lowest edge gain per byte, which may in turn overload their source shards.
    """
    limits, loads = [max(capacity, load) for load in loads], list(loads)
    incoming = defaultdict(list)
    for bucket in sorted(
        move_buckets,
        key=lambda bucket: (bucket["size"] / bucket["gain"], bucket["lot"]),
    ):
        incoming[bucket["target"]].append(bucket)
        loads[bucket["shard"]] -= bucket["size"]
        loads[bucket["target"]] += bucket["size"]
    pending_shards = list(incoming)
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > limits[shard]:
            bucket = incoming[shard].pop()
            loads[shard] -= bucket["size"]
            loads[bucket["shard"]] += bucket["size"]
            pending_shards.append(bucket["shard"])
    return {bucket["lot"] for buckets in incoming.values() for bucket in buckets}, loads


def _balance_shards(
    nodes: DataFrame, loads: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Greedily assign each hash bucket of nodes, largest first, to the least-loaded ``shard``."""
    num_buckets = _BUCKETS_PER_SHARD * len(loads)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets)).cast("int")
    bucket_sizes = nodes.groupBy(bucket).agg(F.sum("size")).collect()
    shard_by_bucket, loads = [0] * num_buckets, list(loads)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for bucket_id, size in sorted(bucket_sizes, key=lambda row: (-row[1], row[0])):
        shard_by_bucket[bucket_id] = shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
    return (
        nodes.withColumn(
            "shard", long_array_literal(shard_by_bucket)[bucket].cast("int")
        ),
        loads,
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, full_shards: set[int], pass_index: int
) -> DataFrame:
    """Return nodes with more edges into a ``target`` shard than their own, and the net ``gain``."""
    neighbours = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    edge_counts = (
        lookup(edges, neighbours, "neighbour", "inner")
        .groupBy("doc_id", "target")
        .count()
    )
    is_current_shard = F.col("target") == F.col("shard")
    has_capacity = (~F.col("target").isin(sorted(full_shards))).alias("has_room")
    tiebreaker = F.xxhash64("doc_id", "target", F.lit(pass_index)).alias("luck")
    counts_by_node = edge_counts.join(assignments, "doc_id").groupBy(
        "doc_id", "size", "shard"
    )
    node_stats = counts_by_node.agg(
        F.max(
            F.when(
                ~is_current_shard, F.struct("count", has_capacity, tiebreaker, "target")
            )
        ).alias("best"),
        F.sum(F.when(is_current_shard, F.col("count")).otherwise(0)).alias("kept"),
        F.sum("count").alias("degree"),
    )
    # Prioritise targets with spare capacity, then higher gain relative to degree, then lower degree.
    priority = "struct(best.has_room, (best.count - kept) / degree, -degree, best.luck) AS turn"
    proposals = node_stats.selectExpr(
        *assignments.columns, "best.target", "best.count - kept AS gain", priority
    )
    return proposals.filter("gain > 0")


def _select_moves(
    assignments: DataFrame,
    edges: DataFrame,
    full_shards: set[int],
    pass_index: int,
    num_shards: int,
) -> DataFrame:
    """Select and bucket the moves whose gain stays positive after higher-priority neighbours move.

    Without this, two linked documents would swap shards in every pass.
    """

    def neighbour_gain(shard_field: str) -> Column:
        return F.expr(
            f"int(other.{shard_field} = target) - int(other.{shard_field} = shard)"
        )

    proposals = checkpoint_table(
        _propose_moves(assignments, edges, full_shards, pass_index), "wishes"
    )
    neighbour_proposals = proposals.selectExpr(
        "doc_id AS neighbour", "struct(shard, target, turn) AS other"
    )
    proposal_pairs = lookup(
        lookup(edges, proposals, "doc_id", "inner"),
        neighbour_proposals,
        "neighbour",
        "inner",
    )
    gain_delta = F.sum(neighbour_gain("target") - neighbour_gain("shard")).alias(
        "change"
    )
    gain_deltas = (
        proposal_pairs.filter("other.turn > turn").groupBy("doc_id").agg(gain_delta)
    )
    buckets_per_pair = max(1, _NUM_MOVE_BUCKETS // num_shards**2)
    shard_pair_id = F.col("shard").cast("long") * num_shards + F.col("target")
    moves = proposals.join(gain_deltas, "doc_id", "left").select(
        *assignments.columns,
        "target",
        (F.col("gain") + F.coalesce("change", F.lit(0))).alias("gain"),
        (
            shard_pair_id * buckets_per_pair
            + F.pmod("turn.luck", F.lit(buckets_per_pair))
        ).alias("lot"),
    )
    return checkpoint_table(moves.filter("gain > 0"), "moves")


def _apply_moves(
    assignments: DataFrame, moves: DataFrame, approved_ids: set[int]
) -> DataFrame:
    approved_buckets = assignments.sparkSession.range(1).select(
        F.explode(long_array_literal(approved_ids)).alias("lot")
    )
    approved_moves = moves.join(F.broadcast(approved_buckets), "lot").select(
        "doc_id", "target"
    )
    shard = F.coalesce("target", "shard").alias("shard")
    return assignments.join(approved_moves, "doc_id", "left").select(
        "doc_id", "size", shard
    )


def _with_slots(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    rows = docs.drop("shard", "slot").select("doc_id", F.struct("*").alias("row"))
    doc_shards = assignments.select(F.col("doc_id").alias("placed_id"), "shard")
    sharded = checkpoint_table(
        rows.join(doc_shards, F.expr("doc_id <=> placed_id")).drop("placed_id"),
        "sharded",
    )
    numbered = scan(sharded, ["shard"], ["doc_id"], count=RunningSum(F.lit(1)))
    return numbered.select("row.*", "shard", (F.col("count") - 1).alias("slot"))
