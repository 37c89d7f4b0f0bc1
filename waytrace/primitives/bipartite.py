"""Repeated neighbour sums over a static bipartite graph, without reshuffling the edges.

The edges are split into partitions (``part``) of bounded size, each packed into one cached row.
Each aggregation sends a partition the values of its source nodes and returns one partial sum for
each of its target nodes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.primitives.batches import Arrays, get_group_slices, map_groups
from waytrace.primitives.sizing import repartition_by_row_count


@dataclass(frozen=True)
class PackedEdges:
    """Edges encoded per partition and side as sorted node ids and one index (*slot*) per edge."""

    parts: DataFrame
    n_links: int

    def sums(self, values: DataFrame, source: str, target: str) -> DataFrame:
        """Return the sum of source values (``total``) and edge count (``n``) per part and target.

        ``values`` must have ``part``, ``source`` and ``value`` for exactly the source nodes of each
        partition.
        """

        def sum_partition(part: pa.Table, messages: pa.Table) -> pa.Table:
            sources, targets, nodes = (
                part[name][0].values.to_numpy() for name in packed_columns
            )
            total = np.bincount(
                targets, messages.sort_by("node")["value"].to_numpy()[sources]
            )
            part_ids = np.full(len(nodes), part["part"][0].as_py())
            return pa.table(
                {
                    "part": part_ids,
                    target: nodes,
                    "total": total,
                    "n": np.bincount(targets),
                }
            )

        packed_columns = [f"{source}_slots", f"{target}_slots", target]
        messages = values.select(
            F.col("part").alias("to"), F.col(source).alias("node"), "value"
        )
        messages = repartition_by_row_count(messages, ["to"], self.n_links).groupBy(
            "to"
        )
        cogrouped = (
            self.parts.select("part", *packed_columns).groupBy("part").cogroup(messages)
        )
        return cogrouped.applyInArrow(
            sum_partition, f"part bigint, {target} bigint, total double, n bigint"
        )


@contextmanager
def packed_links(links: DataFrame, ends: Sequence[str]) -> Iterator[PackedEdges]:
    """Pack and cache ``links``, which has ``part`` and the two integer columns named in ``ends``.

    Unlike a checkpoint, caching preserves the partitioning.
    """
    columns = [f"{side} array<bigint>, {side}_slots array<int>" for side in ends]
    schema = ", ".join(["part bigint", *columns])
    parts = map_groups(
        links.select("part", *ends), ["part"], [], partial(_pack_edges, ends), schema
    )
    n_links = links.count()
    parts = repartition_by_row_count(parts, ["part"], n_links).persist()
    try:
        parts.count()
        yield PackedEdges(parts, n_links)
    finally:
        parts.unpersist()


def _pack_edges(ends: Sequence[str], links: Arrays, starts: np.ndarray) -> Arrays:
    packed = {"part": links["part"][starts]}
    for side in ends:
        encoded = [
            np.unique(links[side][group], return_inverse=True)
            for group in get_group_slices(starts)
        ]
        packed[side] = [nodes.astype(np.int64) for nodes, _ in encoded]
        packed[f"{side}_slots"] = [slots.astype(np.int32) for _, slots in encoded]
    return packed
