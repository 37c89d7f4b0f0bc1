"""Count links within a large family of near-duplicates without comparing their texts.

A *family* consists of all texts diffed against the same consensus set of n-grams. Each text is
represented by its few *deviations* from that set and its *excess*: how far they exceed its half of
the distance budget for a link. Two texts are linked if and only if the sum of their excesses is at
most the credit for their shared deviations.

Pairs whose excesses sum to 0 or less are therefore counted from a histogram. Only texts that share
a deviation are compared, once per *kind*: an equivalence class of texts with the same excess and
shared deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.llm.arrays import RaggedArray, lengths_to_offsets, parent_indices
from waytrace.llm.tasks import Columns, rebatch_by_key, map_partitions
from waytrace.primitives.groups import join_lookup, union_all, with_group_aggregates
from waytrace.sources.scratch import checkpoint

# Fixed overhead per kind, measured in deviations. Also bounds the number of kinds per block.
_KIND_WEIGHT = 100
_MEMBER_COLUMNS = ["node", "n_rows", "core", "excess"]
_TILE_KEYS = ["core", "low", "high"]


def link_families(members: DataFrame, credit: int, block_size: int) -> DataFrame:
    """Return partial ``node, root, n_near`` results: component roots and linked row counts.

    ``members`` has ``node, n_rows, excess, deviations`` and the family key ``core``. Each shared
    deviation is worth ``credit``. Each task compares two blocks of about ``block_size`` deviations.
    """
    parts = [_guaranteed_links(members.select(_MEMBER_COLUMNS))]
    if not members.where("excess > 0").isEmpty():
        parts.append(_links_by_shared_deviations(members, credit, block_size))
    return union_all(parts).where("n_near > 0")


def union_trees(roots: np.ndarray, row_idx: int, neighbours: np.ndarray) -> None:
    """Merge the components of a row and its neighbours in place, keeping the smallest root."""
    if (roots[neighbours] != roots[row_idx]).any():
        roots_to_merge = np.append(roots[neighbours], roots[row_idx])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()


def _guaranteed_links(members: DataFrame) -> DataFrame:
    """Count links with total excess <= 0. All their nodes link to the minimum-excess root."""
    histogram = members.groupBy("core", "excess").agg(
        F.sum("n_rows").alias("n"), F.min("node").alias("lowest")
    )
    counts = histogram.selectExpr("core", "excess AS bound", "n", "lowest")
    running_window = Window.partitionBy("core").orderBy("bound")
    cumulative = union_all(
        [histogram.selectExpr("core", "excess", "-excess AS bound"), counts]
    ).select(
        *["core", "excess"],
        F.sum("n").over(running_window).alias("n_reached"),
        F.first("lowest", ignorenulls=True).over(running_window).alias("root"),
    )
    linked = join_lookup(members, cumulative.dropna(), ["core", "excess"], ["node"])
    return linked.selectExpr(
        "node", "root", "n_reached - if(excess <= 0, n_rows, 0) AS n_near"
    )


def _links_by_shared_deviations(
    members: DataFrame, credit: int, block_size: int
) -> DataFrame:
    """Count links that depend on shared deviations, both within and between kinds."""
    deviations = members.select(
        *_MEMBER_COLUMNS, F.explode("deviations").alias("deviation")
    )
    aggregates = {"n_uses": (F.sum, F.lit(1)), "loosest": (F.max, "excess")}
    signatures = checkpoint(
        with_group_aggregates(deviations, ["core", "deviation"], ["node"], **aggregates)
        .where("n_uses > 1 AND excess + loosest > 0")
        .groupBy(_MEMBER_COLUMNS)
        .agg(F.sort_array(F.collect_list("deviation")).alias("shared"))
    )
    aggregates = {"kind": (F.min, "node"), "n_alike": (F.sum, "n_rows")}
    nodes = checkpoint(
        with_group_aggregates(
            signatures, ["core", "excess", "shared"], ["node"], **aggregates
        )
    )
    within_kind = nodes.where(f"excess > 0 AND 2 * excess <= {credit}L * size(shared)")
    cross_kind = _compare_kinds(nodes.where("node = kind"), credit, block_size)
    cross_kind = join_lookup(
        nodes.select("node", "kind"), cross_kind, ["kind"], ["node"]
    ).drop("kind")
    return cross_kind.unionByName(
        within_kind.selectExpr("node", "kind root", "n_alike - n_rows n_near")
    )


def _compare_kinds(kinds: DataFrame, credit: int, block_size: int) -> DataFrame:
    """Return ``kind, root, n_near`` for each tile (block pair) where a kind links to others."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _link_kinds(tile, credit) for tile in rebatch_by_key(batches, _TILE_KEYS)
        )

    weight = F.size("shared") + _KIND_WEIGHT
    kinds = with_group_aggregates(kinds, ["core"], ["kind"], load=(F.sum, weight))
    n_blocks = F.ceil(F.col("load") / block_size)
    tiles = (
        kinds.withColumn("block", F.pmod(F.xxhash64("kind"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "kind", "n_alike", "excess", "shared")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(_TILE_KEYS)
    )
    return map_partitions(
        tiles, compare_tiles, "kind bigint, root bigint, n_near bigint"
    )


def _link_kinds(tile: pa.RecordBatch, credit: int) -> Columns:
    columns = ["block", "kind", "n_alike", "excess"]
    blocks, kinds, kind_sizes, excess = (tile[name].to_numpy() for name in columns)
    codes, _ = pd.factorize(tile["shared"].flatten().to_numpy())
    shared = RaggedArray(
        codes, lengths_to_offsets(tile["shared"].value_lengths().to_numpy())
    )
    postings = RaggedArray(
        parent_indices(shared.offsets)[np.argsort(codes)],
        lengths_to_offsets(np.bincount(codes)),
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    roots = kinds.copy()
    n_near = np.zeros(len(kinds), np.int64)
    for i in range(len(kinds)):
        n_shared = np.bincount(postings.take(shared[i]).values, minlength=len(kinds))
        n_shared[i if is_diagonal else blocks == blocks[i]] = 0
        pair_excess = excess + excess[i]
        neighbours = np.flatnonzero(
            (pair_excess > 0) & (pair_excess <= credit * n_shared)
        )
        n_near[i] = kind_sizes[neighbours].sum()
        union_trees(roots, i, neighbours)
    return {
        "kind": kinds[n_near > 0],
        "root": roots[n_near > 0],
        "n_near": n_near[n_near > 0],
    }
