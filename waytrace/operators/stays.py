"""Stay point detection.

Each track is segmented into *runs*, each starting at an anchor point. The first point is an anchor,
and the next point outside that anchor's radius starts a new run. A run that meets the minimum
duration is a stay point.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.geo import EARTH_RADIUS_KM
from waytrace.functions.times import from_epoch, to_epoch
from waytrace.operators.tracks import (
    ORDER_BY_TIME,
    POSITION_COLUMNS,
    build_usable_tracks,
)
from waytrace.primitives.batches import (
    Arrays,
    Kernel,
    mark_group_ends,
    map_groups,
    take,
)
from waytrace.primitives.groups import union_all
from waytrace.primitives.sequences import BLOCK_COLUMN, Sequences
from waytrace.primitives.sizing import broadcast_if_small
from waytrace.sources.scratch import checkpoint

_BLOCK_KEYS = ["activity_id", BLOCK_COLUMN]
_ANCHOR_COLUMNS = ["second", "id", *POSITION_COLUMNS]
_RUN_SCHEMA = (
    f"activity_id bigint, {BLOCK_COLUMN} bigint, second bigint, id bigint, latitude double, "
    "longitude double, last_second bigint, n_points bigint, first_anchor_id bigint"
)

_LOOKAHEAD_OFFSETS = np.arange(1, 17)


def detect_stay_points(
    points: DataFrame, radius_km: float = 0.2, min_seconds: int = 1200
) -> DataFrame:
    """Return the runs that stay within ``radius_km`` of their anchor for at least ``min_seconds``."""
    kernel = partial(_find_runs_kernel, radius_km, min_seconds)
    sequences = build_usable_tracks(points, ORDER_BY_TIME)
    sequences = sequences.with_columns(second=to_epoch("date_time"), weight=F.lit(1))
    runs = _find_runs(
        sequences.whole_groups().withColumn(BLOCK_COLUMN, F.lit(0).cast("bigint")),
        kernel,
    )
    if sequences.is_cut:
        runs = union_all(
            [runs, _find_runs_across_blocks(sequences.cut_groups(), kernel)]
        )
    return runs.where(F.col("last_second") - F.col("second") >= min_seconds).select(
        "activity_id",
        F.col("id").alias("anchor_id"),
        *POSITION_COLUMNS,
        from_epoch("second").alias("arrived_at"),
        from_epoch("last_second").alias("left_at"),
        "n_points",
    )


def _find_runs_across_blocks(sequences: Sequences, kernel: Kernel) -> DataFrame:
    """Find runs in tracks that are split into blocks, using fixed-point iteration.

    A block's runs depend on the anchor it inherits. The first pass scans all blocks without one.
    Each block then inherits the last anchor of the nearest preceding block in which a run ended,
    and blocks whose inherited anchor changed are rescanned until convergence. The result matches
    a sequential scan. It takes at most one pass per block, and typically two or three in total,
    because anchor sequences converge at any long step.
    """
    runs = checkpoint(_find_runs(sequences.frame, kernel))
    while True:
        stale_blocks = checkpoint(_find_stale_blocks(runs))
        n_stale = stale_blocks.count()
        if not n_stale:
            return runs.groupBy("activity_id", *_ANCHOR_COLUMNS).agg(
                F.max("last_second").alias("last_second"),
                F.sum("n_points").alias("n_points"),
            )
        stale_keys = broadcast_if_small(stale_blocks.select(_BLOCK_KEYS), n_stale)
        # Prepend the inherited anchor to its block with zero weight to exclude it from n_points.
        inherited_anchors = stale_blocks.withColumn("weight", F.lit(0))
        rescan_points = union_all(
            [
                inherited_anchors,
                sequences.frame.join(stale_keys, _BLOCK_KEYS, "left_semi"),
            ]
        )
        runs = checkpoint(
            runs.join(stale_keys, _BLOCK_KEYS, "left_anti").union(
                _find_runs(rescan_points, kernel)
            )
        )


def _find_stale_blocks(runs: DataFrame) -> DataFrame:
    """Return the blocks scanned with an outdated anchor, each with the anchor it should inherit."""
    blocks = runs.groupBy(*_BLOCK_KEYS, "first_anchor_id").agg(
        F.count("*").alias("n_runs"),
        F.max(F.struct(*_ANCHOR_COLUMNS)).alias("last_anchor"),
    )
    block_window = Window.partitionBy("activity_id").orderBy(BLOCK_COLUMN)
    propagates_anchor = (F.col("n_runs") > 1) | (F.row_number().over(block_window) == 1)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.withColumn("handed_on", F.when(propagates_anchor, F.col("last_anchor")))
        .withColumn(
            "anchor", F.last("handed_on", ignorenulls=True).over(preceding_window)
        )
        .where(F.col("anchor.id") != F.col("first_anchor_id"))
        .select(*_BLOCK_KEYS, "anchor.*")
    )


def _find_runs(points: DataFrame, kernel: Kernel) -> DataFrame:
    kernel_input = points.select(*_BLOCK_KEYS, *_ANCHOR_COLUMNS, "weight")
    return map_groups(kernel_input, _BLOCK_KEYS, ["second", "id"], kernel, _RUN_SCHEMA)


def _find_runs_kernel(
    radius_km: float, min_seconds: int, points: Arrays, starts: np.ndarray
) -> Arrays:
    """Return runs that reach ``min_seconds``, or touch a block boundary and may extend past it."""
    is_anchor = _mark_anchors(points, starts, radius_km)
    is_run_end = mark_group_ends(is_anchor)
    runs = take(points, is_anchor)
    runs["last_second"] = points["second"][is_run_end]
    runs["n_points"] = np.add.reduceat(
        points["weight"].astype(np.int64), np.flatnonzero(is_anchor)
    )
    runs["first_anchor_id"] = points["id"][starts][np.cumsum(starts[is_anchor]) - 1]
    is_boundary_run = starts[is_anchor] | mark_group_ends(starts)[is_run_end]
    return take(
        runs, is_boundary_run | (runs["last_second"] - runs["second"] >= min_seconds)
    )


def _mark_anchors(points: Arrays, starts: np.ndarray, radius_km: float) -> np.ndarray:
    """Return a mask of anchor points, using chord distance between unit vectors, not arc length.

    A step longer than twice the radius always ends a run, so it starts an independent segment.
    All segments are then scanned together, each advancing to its next anchor or by one lookahead
    window per iteration.
    """
    latitude, longitude = (np.radians(points[name]) for name in POSITION_COLUMNS)
    cos_latitude = np.cos(latitude)
    unit_vectors = np.array(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )
    max_chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    is_anchor = starts.copy()
    is_anchor[1:] |= np.linalg.norm(np.diff(unit_vectors), axis=0) > 2.001 * max_chord

    anchors = np.flatnonzero(is_anchor)
    segment_ends = np.flatnonzero(mark_group_ends(is_anchor))
    cursors = anchors
    while (is_active := cursors < segment_ends).any():
        anchors = anchors[is_active]
        segment_ends = segment_ends[is_active]
        lookahead = np.minimum(
            cursors[is_active, None] + _LOOKAHEAD_OFFSETS, segment_ends[:, None]
        )
        is_outside = (
            np.linalg.norm(
                unit_vectors[:, lookahead] - unit_vectors[:, anchors, None], axis=0
            )
            > max_chord
        )
        exits_radius = is_outside.any(axis=1)
        cursors = np.where(
            exits_radius, lookahead[:, 0] + is_outside.argmax(axis=1), lookahead[:, -1]
        )
        anchors = np.where(exits_radius, cursors, anchors)
        is_anchor[anchors] = True
    return is_anchor
