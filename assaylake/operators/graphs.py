"""Iterative join-based graph algorithms over an edge table with ``source`` and ``target`` columns.

Intermediate results are checkpointed to shared storage, which truncates lineage and limits the cost
of a lost executor to a few iterations. High-degree nodes use map-side aggregation and salted joins.
"""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators.joins import broadcast_if_small, lookup_join
from assaylake.operators.skew import HotKeyDetector
from assaylake.sources.scratch import Staged, materialize, stage

_PRUNE_INTERVAL_HOPS = 5
_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by an arbitrary member node.

    Each iteration merges every node into a nearby node with a low random priority, then continues
    on the contracted graph. The graph shrinks geometrically, so even a long chain needs only a
    logarithmic number of iterations, and all but the first few are cheap.
    """
    graph = stage(_to_undirected(edges))
    mappings: list[Staged] = []
    while graph.rows or not mappings:
        mappings.append(_choose_leaders(graph.frame, seed=len(mappings)))
        relabeled = _relabel_nodes(graph.frame, mappings[-1], "source", "target")
        contracted = stage(
            _to_undirected(relabeled.where(F.col("source") != F.col("target")))
        )
        graph.remove()
        graph = contracted
    # Later mappings are smaller, so compose them from last to first.
    leaders = mappings.pop()
    while mappings:
        leaders = stage(_relabel_nodes(mappings.pop().frame, leaders, "leader"))
    return leaders.frame.withColumnRenamed("leader", "component")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins``, with its nearest ``origin`` and ``hops``.

    Runs a multi-source breadth-first search, breaking ties by the smallest origin. Edges into
    visited nodes are pruned every few hops, so later iterations read very little data.
    """
    start = origins.select("node").distinct()
    frontier = stage(
        start.select("node", F.lit(0).alias("hops"), F.col("node").alias("origin"))
    )
    graph = stage(edges.select(F.col("source").alias("node"), "target").distinct())
    hot_keys = HotKeyDetector(graph.frame, ["node"])
    layers, unpruned = [frontier], frontier
    while frontier.rows:
        neighbours = (
            lookup_join(graph.frame, frontier, ["node"], hot=hot_keys)
            .groupBy(F.col("target").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin"))
        )
        visited = unpruned.select("node")
        frontier = stage(
            neighbours.join(broadcast_if_small(visited), "node", "left_anti")
        )
        layers.append(frontier)
        if len(layers) % _PRUNE_INTERVAL_HOPS:
            unpruned = unpruned.union(frontier)
        elif frontier.rows:
            visited_targets = visited.renamed(node="target")
            pruned = stage(
                lookup_join(graph.frame, visited_targets, ["target"], "left_anti")
            )
            graph.remove()
            graph = pruned
            hot_keys = HotKeyDetector(pruned.frame, ["node"])
            unpruned = frontier
    return Staged.union(*layers).frame


def propagate(
    edges: DataFrame, initial_values: DataFrame, own_share: float, steps: int
) -> DataFrame:
    """Blend each node's ``own`` value with the mean of its in-neighbours for ``steps`` iterations.

    ``edges`` must be distinct, and ``initial_values`` must cover every ``node`` and be cheap to
    re-read. The result has ``own``, the final ``value`` and the in-degree ``sources``. Nodes with
    no incoming edges keep their initial value. The edges are shuffled and sorted only once.
    """
    graph = materialize(edges.select(F.col("source").alias("node"), "target"))
    hot_keys = HotKeyDetector(graph, ["node"])
    keys = ["node", "_salt"]
    num_partitions = settings.get_shuffle_partitions(edges.sparkSession)
    graph = graph.withColumn("_salt", hot_keys.salt(F.hash("target"))).repartition(
        num_partitions, *keys
    )
    graph = graph.sortWithinPartitions(keys).persist()

    own_value = F.max("own")
    blended = F.coalesce(
        own_value * own_share + F.avg("value") * (1 - own_share), own_value
    )
    aggregates = (
        own_value.alias("own"),
        blended.alias("value"),
        F.count("value").alias("sources"),
    )
    values = initial_values.withColumn("value", F.col("own"))
    try:
        for step in range(1, steps + 1):
            senders = values.select(
                "node", "value", hot_keys.every_salt().alias("_salt")
            )
            messages = graph.join(senders, keys).select(
                F.col("target").alias("node"), "value"
            )
            combined = messages.unionByName(initial_values, allowMissingColumns=True)
            values = combined.groupBy("node").agg(*aggregates)
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                values = materialize(values)
    finally:
        graph.unpersist()
    return values


def _to_undirected(edges: DataFrame) -> DataFrame:
    min_node = F.least("source", "target")
    max_node = F.greatest("source", "target")
    return edges.select(min_node.alias("source"), max_node.alias("target")).distinct()


def _choose_leaders(links: DataFrame, seed: int) -> Staged:
    """Map each ``node`` to a ``leader`` within two hops, using random priorities.

    Each hop goes to the lowest-priority neighbour, and the lower of the two becomes the leader.
    Local minima also take both hops, so a hub and its leaves share a leader after one iteration.
    """

    def with_priority(column: str) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), column), F.col(column).alias("node"))

    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in permutations(["source", "target"])
    ]
    neighbours = links.select(F.inline(F.array(*directions))).groupBy("node")
    one_hop = stage(
        neighbours.agg(F.min(with_priority("neighbour"))["node"].alias("first"))
    )
    two_hops = lookup_join(
        one_hop.frame, one_hop.renamed(node="first", first="second"), ["first"]
    )
    leader = F.least(with_priority("first"), with_priority("second"))["node"]
    return stage(two_hops.select("node", leader.alias("leader")))


def _relabel_nodes(rows: DataFrame, leaders: Staged, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their leaders, leaving unmapped nodes unchanged."""
    relabeled = rows
    for column in columns:
        mapping = leaders.renamed(node=column, leader="_leader")
        joined = lookup_join(
            relabeled, mapping, [column], "left", hot=HotKeyDetector(rows, [column])
        )
        relabeled = joined.withColumn(column, F.coalesce("_leader", column)).drop(
            "_leader"
        )
    return relabeled
