"""Minimum-cost maximum bipartite matching over weighted edges.

Interchangeable items are represented by one node with a count, so duplicates add no extra work.
Connected components are independent. Each is solved by successive shortest augmenting paths, using
node potentials to keep every search local.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from waytrace.primitives.batches import (
    Arrays,
    get_group_slices,
    map_groups,
    build_output_schema,
    take,
)
from waytrace.primitives.graphs import connected_components

# Sentinel target for unmatched sources.
_UNASSIGNED = math.inf


def solve_min_cost_assignment(links: DataFrame) -> DataFrame:
    """Return the matched edges with ``n_pairs``, ``sources_before`` and ``targets_before``.

    ``links`` has ``source, n_sources, target, n_targets`` and a non-negative integer ``cost``, and
    is read twice. Source and target ids must be disjoint. The two ``*_before`` columns count the
    items at each endpoint that are already assigned to earlier edges. Additional columns are passed
    through and must not contain nulls.
    """
    components = connected_components(links).withColumnRenamed("node", "source")
    extra_ddl = "n_pairs bigint, sources_before bigint, targets_before bigint"
    schema = build_output_schema(links, links.columns, extra_ddl)
    labelled = links.join(components, "source")
    return map_groups(
        labelled, ["component"], ["source", "target"], _assignment_kernel, schema
    )


def _assignment_kernel(links: Arrays, starts: np.ndarray) -> Arrays:
    names = ["source", "n_sources", "target", "n_targets", "cost"]
    table = np.column_stack([links[name] for name in names])
    links["n_pairs"] = np.minimum(links["n_sources"], links["n_targets"])
    for component in get_group_slices(starts):
        if component.stop - component.start > 1:
            links["n_pairs"][component] = assign(table[component].tolist())
    matched = take(links, links["n_pairs"] > 0)
    for side in ("source", "target"):
        running_total = (
            pd.Series(matched["n_pairs"]).groupby(matched[side]).cumsum().to_numpy()
        )
        matched[f"{side}s_before"] = running_total - matched["n_pairs"]
    return matched


def assign(links: list[list[int]]) -> list[int]:
    """Return the matched pair count for each ``source, n_sources, target, n_targets, cost`` row."""
    # The penalty for an unmatched source exceeds what any reassignment can save.
    penalty = sum(link[-1] for link in links) + 1
    costs = defaultdict(lambda: {_UNASSIGNED: penalty})
    supply = {}
    capacity = {_UNASSIGNED: math.inf}
    for source, n_sources, target, n_targets, cost in links:
        costs[source][target], supply[source], capacity[target] = (
            cost,
            n_sources,
            n_targets,
        )
    potentials, flow = Counter(), defaultdict(Counter)

    def find_augmenting_path(source: int) -> list[tuple]:
        """Return the cheapest reassignment path from a target with capacity back to ``source``."""
        queue = [
            (cost + potentials[dst], dst, source, _UNASSIGNED)
            for dst, cost in costs[source].items()
        ]
        heapq.heapify(queue)
        distances, moves = {}, {}
        while True:
            distance, target, moved_source, prev_target = heapq.heappop(queue)
            if target in distances:
                continue
            distances[target], moves[target] = distance, (
                moved_source,
                prev_target,
                target,
            )
            if capacity[target]:
                break
            for src in +flow[target]:
                base_cost = distance - costs[src][target] - potentials[target]
                for dst, cost in costs[src].items():
                    if dst not in distances:
                        heapq.heappush(
                            queue,
                            (base_cost + cost + potentials[dst], dst, src, target),
                        )
        for node, node_distance in distances.items():
            potentials[node] += distance - node_distance
        path = [moves[target]]
        while path[-1][1] != _UNASSIGNED:
            path.append(moves[path[-1][1]])
        return path

    for source in supply:
        while supply[source]:
            path = find_augmenting_path(source)
            residuals = [flow[prev_target][src] for src, prev_target, _ in path[:-1]]
            bottleneck = min(supply[source], capacity[path[0][2]], *residuals)
            supply[source] -= bottleneck
            capacity[path[0][2]] -= bottleneck
            for moved_source, prev_target, target in path:
                flow[prev_target][moved_source] -= bottleneck
                flow[target][moved_source] += bottleneck
    return [flow[target][source] for source, _, target, _, _ in links]
