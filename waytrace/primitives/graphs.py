"""Graph algorithms on edge lists with the columns ``source`` and ``target``.

Iterations are checkpointed to truncate lineage and limit recomputation after an executor failure.
"""

from __future__ import annotations

import heapq
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.primitives.batches import Arrays, map_groups, take
from waytrace.primitives.groups import with_group_aggregates
from waytrace.primitives.sizing import (
    broadcast_if_small,
    max_group_rows,
    get_shuffle_partitions,
)
from waytrace.sources.scratch import checkpoint

# Sentinel ID of PageRank's virtual pool node, far below any real node ID.
_POOL = -(2**62)
_ITERATIONS_PER_QUERY = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``links``, treating edges as undirected.

    Each component is labelled with the ID of an arbitrary member node. Edges are sorted and split
    into chunks of bounded size, and each chunk contracts its local components to root nodes. A
    node with different roots in different chunks creates edges between those roots, forming a
    smaller graph for the next iteration. Roots are chosen by a hash that is reseeded every
    iteration, so long chains shrink by a constant factor regardless of their node IDs.
    """
    mappings = []
    for iteration in itertools.count():
        roots = checkpoint(_contract_edges(links, iteration))
        mappings.append(roots.where(F.col("root") == F.col("component")).drop("root"))
        root_edges = roots.where(F.col("root") != F.col("component"))
        if root_edges.isEmpty():
            break
        links = root_edges.select(
            F.col("root").alias("source"), F.col("component").alias("target")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = components.toDF("component", "merged")
        components = mapping.join(merged, "component", "left").select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _contract_edges(links: DataFrame, iteration: int) -> DataFrame:
    """Return one row per node and local root, with the node's selected root as ``component``."""

    def hash_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col)

    def build_edge(source_col: str, target_col: str) -> Column:
        return F.struct(
            F.col(source_col).alias("source"), F.col(target_col).alias("target")
        )

    max_rows = F.lit(max_group_rows(links.sparkSession))
    chunks = (
        links.select(
            F.inline(
                F.array(build_edge("source", "target"), build_edge("target", "source"))
            )
        )
        .distinct()
        .orderBy("source", "target")
        .withColumns(
            {
                "chunk": F.call_function(
                    "div", F.monotonically_increasing_id(), max_rows
                ),
                "source_priority": hash_priority("source"),
                "target_priority": hash_priority("target"),
            }
        )
    )
    node_type = links.schema["source"].dataType.simpleString()
    roots = map_groups(
        chunks, ["chunk"], [], _find_roots, f"node {node_type}, root {node_type}"
    )
    # A node has at most one root per chunk, so this window is small even for high-degree nodes.
    selected_root = F.min_by("root", hash_priority("root")).over(
        Window.partitionBy("node")
    )
    return roots.withColumn("component", selected_root).distinct()


def _find_roots(links: Arrays, _: np.ndarray) -> Arrays:
    """Find each node's root by vectorized union-find, using hooking and pointer jumping."""
    endpoints = np.concatenate([links["source"], links["target"]])
    priorities = np.concatenate([links["source_priority"], links["target_priority"]])
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_indices], kind="stable")
    nodes = nodes[priority_order]
    left, right = np.split(np.argsort(priority_order)[inverse], 2)

    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return {"node": nodes, "root": nodes[root]}


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return ``node, score`` from PageRank weighted by ``weight``, with uniform initial scores.

    Node IDs are bigints, and every node must be the target of an edge; a zero-weight self-loop is
    enough. Dangling nodes (no outgoing weight) distribute their score uniformly over all nodes.

    A node's score is the rank it ``received`` along edges plus a uniform share of the residual
    rank. Computing that share directly would need a global sum between iterations. Instead, a
    virtual *pool* node receives a copy of every contribution and sends each node the contribution
    from its in-neighbours' uniform shares. Each iteration is then one join and one aggregation,
    and several iterations run in a single query.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    links = checkpoint(links)
    n_edges, n_nodes = links.agg(F.count("*"), F.count_distinct("target")).first()
    # The pool has an edge to every node, so salt its sender ID to avoid a hot key.
    n_salts = get_shuffle_partitions(links.sparkSession)
    transitions = checkpoint(
        with_group_aggregates(links, ["source"], ["target"], outgoing=(F.sum, "weight"))
        .cube("source", "target")
        .agg(
            F.zeroifnull(F.sum(damping * F.try_divide("weight", "outgoing"))).alias(
                "share"
            )
        )
        .selectExpr(
            f"coalesce(source, {_POOL} + pmod(xxhash64(target), {n_salts})) AS sender",
            f"coalesce(target, {_POOL}) AS node",
            "share",
        )
    )
    transitions = broadcast_if_small(transitions, n_edges + 2 * n_nodes + 1)

    state = links.sparkSession.range(_POOL, _POOL + 1, 1, 1).selectExpr(
        "id node", "0D received"
    )
    for iteration in range(1, iterations + 1):
        messages = state.selectExpr(
            f"explode(sequence(node, node + if(node = {_POOL}, {n_salts - 1}, 0))) AS sender",
            f"if(node = {_POOL}, try_divide(1 - received, {n_nodes}), received) AS amount",
        )
        contributions = messages.join(transitions, "sender").groupBy("node")
        state = contributions.agg(F.expr("sum(amount * share) AS received"))
        if iteration % _ITERATIONS_PER_QUERY == 0 or iteration == iterations:
            state = checkpoint(state)
    pool_row = state.where(F.col("node") == _POOL).first()
    uniform_share = (1 - pool_row.received) / n_nodes if pool_row else 0.0
    scores = state.select("node", (F.col("received") + uniform_share).alias("score"))
    return scores.where(F.col("node") != _POOL)


def shortest_paths(
    links: DataFrame, origin: int, partitioner: Callable[[str], Column]
) -> DataFrame:
    """Return ``node, distance`` for nodes reachable from ``origin``, weighting edges by ``cost``.

    Node IDs are bigints. ``partitioner(column)`` assigns nodes to graph partitions (``district``)
    with a bounded number of edges. Each iteration runs Dijkstra's algorithm in the partitions
    where an entry node's distance improved, so the iteration count depends on how many partition
    boundaries a path crosses rather than on its number of edges.
    """
    crosses_boundary = (partitioner("source") != partitioner("target")).alias("leaves")
    links = checkpoint(
        links.where(F.col("source") != F.col("target")).select(
            partitioner("source").alias("district"),
            "source",
            "target",
            "cost",
            crosses_boundary,
        )
    )
    distances = links.sparkSession.range(origin, origin + 1, 1, 1).selectExpr(
        "id node", "0L distance"
    )
    frontier, frontier_size = distances, 1
    while frontier_size:
        # Encode each frontier node as a self-loop whose cost is its current distance.
        seeds = frontier.select(
            partitioner("node"), "node", "node", "distance", F.lit(False)
        )
        seeds = seeds.toDF(*links.columns)
        active_partitions = broadcast_if_small(seeds.select("district"), frontier_size)
        active_edges = links.join(active_partitions, "district", "left_semi").union(
            seeds
        )
        candidates = map_groups(
            active_edges,
            ["district"],
            [],
            _shortest_paths_kernel,
            "node bigint, distance bigint, abroad boolean",
        )
        distances = checkpoint(
            candidates.union(distances.select("node", "distance", F.lit(False)))
            .groupBy("node")
            .agg(
                F.min("distance").alias("distance"),
                F.min(F.when(~F.col("abroad"), F.col("distance"))).alias("explored_at"),
            )
        )
        frontier = distances.where(~F.col("distance").eqNullSafe(F.col("explored_at")))
        frontier_size = frontier.count()
    return distances.select("node", "distance")


def _shortest_paths_kernel(links: Arrays, starts: np.ndarray) -> Arrays:
    partitions = np.split(np.arange(len(starts)), np.flatnonzero(starts)[1:])
    results = [
        result for indices in partitions for result in _dijkstra(take(links, indices))
    ]
    return dict(zip(["node", "distance", "abroad"], map(np.array, zip(*results))))


def _dijkstra(links: Arrays) -> Iterator[tuple[int, int, bool]]:
    """Yield each node reachable from a partition's seeds, its distance and whether it is external."""
    adjacency, heap = defaultdict(list), []
    columns = (links[name].tolist() for name in ("source", "target", "cost", "leaves"))
    for source, target, cost, crosses_boundary in zip(*columns):
        (heap if source == target else adjacency[source]).append(
            (cost, target, crosses_boundary)
        )
    heapq.heapify(heap)
    settled = set()
    while heap:
        distance, node, is_external = heapq.heappop(heap)
        if node not in settled:
            settled.add(node)
            yield node, distance, is_external
            for cost, target, crosses_boundary in adjacency[node]:
                heapq.heappush(heap, (distance + cost, target, crosses_boundary))
