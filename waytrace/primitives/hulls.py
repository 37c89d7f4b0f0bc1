"""Exact convex hulls of grouped integer ``x, y`` points. Coordinate spans must be below 2**31.

The hull of a union equals the hull of its parts' hull vertices, which allows a tree aggregation:
hulls are computed within each task, then over progressively fewer buckets per group. Only hull
vertices are passed to the next level.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.primitives.batches import (
    Arrays,
    get_group_start_indices,
    mark_group_ends,
    map_groups,
    map_partial_groups,
    build_output_schema,
    take,
)
from waytrace.primitives.groups import join_lookup
from waytrace.primitives.sizing import max_group_rows
from waytrace.sources.scratch import checkpoint

_XY = ["x", "y"]
# Each level of the aggregation tree reduces the bucket count by at least this factor.
_FAN_IN = 8


def prune_hull_points_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop non-vertex points within each partition, without a shuffle. Hulls are unchanged."""
    df = df.select(*keys, *_XY)
    return map_partial_groups(df, keys, _XY, _hull_vertices_kernel, df.schema)


def reduce_hull_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune large groups in hash buckets until each fits in one task or has only hull vertices."""
    df, max_rows = checkpoint(df.select(*keys, *_XY)), max_group_rows(df.sparkSession)
    bucket_limit = 2**62
    while True:
        n_buckets = F.least(F.ceil(F.count("*") / max_rows), F.lit(bucket_limit)).alias(
            "n_shares"
        )
        large_groups = df.groupBy(*keys).agg(n_buckets).where(F.col("n_shares") > 1)
        if not (max_buckets := large_groups.agg(F.max("n_shares")).first()[0]):
            return df
        bucket = F.pmod(
            F.xxhash64(*_XY, F.lit(bucket_limit)), F.coalesce("n_shares", F.lit(1))
        )
        bucketed_df = join_lookup(
            df.distinct(), large_groups, keys, _XY, "left"
        ).withColumn("share", bucket)
        pruned_df = map_groups(
            bucketed_df.drop("n_shares"),
            [*keys, "share"],
            _XY,
            _hull_vertices_kernel,
            df.schema,
        )
        df = checkpoint(pruned_df)
        bucket_limit = max_buckets // _FAN_IN


def compute_convex_hulls(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's convex hull from the output of ``reduce_hull_candidates``.

    Returns the keys and ``corner_no, x, y, area`` for each vertex. Vertices are numbered from 1,
    anticlockwise from the smallest ``(x, y)``. Points along an edge are excluded, so a single
    distinct point gives one vertex and collinear points give two.
    """
    schema = build_output_schema(
        df, keys, "corner_no int, x bigint, y bigint, area double"
    )
    return map_groups(df.select(*keys, *_XY), keys, _XY, _convex_hull_kernel, schema)


def _find_lower_hull(x: np.ndarray, y: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask of the lower hull vertices, using Quickhull vectorized across all groups."""
    is_vertex = starts | mark_group_ends(starts)
    indices = np.arange(len(x))
    while not (on_hull := is_vertex[indices]).all():
        left = indices[get_group_start_indices(on_hull)]
        right = indices[::-1][get_group_start_indices(on_hull[::-1])][::-1]
        depths = (y[right] - y[left]) * (x[indices] - x[left])
        depths -= (x[right] - x[left]) * (y[indices] - y[left])
        max_depths = np.maximum.reduceat(depths, np.flatnonzero(on_hull))[
            np.cumsum(on_hull) - 1
        ]
        farthest = np.flatnonzero((depths == max_depths) & (depths > 0))
        # Points tied for maximum depth are collinear, and only the outermost are vertices.
        is_vertex[indices[farthest[np.diff(left[farthest], prepend=-1) != 0]]] = True
        indices = indices[on_hull | (depths > 0)]
    return is_vertex


def _compute_half_hulls(
    points: Arrays, starts: np.ndarray
) -> tuple[Arrays, np.ndarray, np.ndarray]:
    """Return the sorted hull vertices, their group start mask and their lower hull mask."""
    is_distinct = starts.copy()
    is_distinct[1:] |= (np.diff(points["x"]) != 0) | (np.diff(points["y"]) != 0)
    points, starts = take(points, is_distinct), starts[is_distinct]
    lower, upper = (
        _find_lower_hull(points["x"], sign * points["y"], starts) for sign in (1, -1)
    )
    return take(points, lower | upper), starts[lower | upper], lower[lower | upper]


def _hull_vertices_kernel(points: Arrays, starts: np.ndarray) -> Arrays:
    return _compute_half_hulls(points, starts)[0]


def _convex_hull_kernel(points: Arrays, starts: np.ndarray) -> Arrays:
    vertices, starts, is_lower = _compute_half_hulls(points, starts)
    indices = np.arange(len(starts))
    start_indices = get_group_start_indices(starts)
    vertices = take(
        vertices,
        np.lexsort((np.where(is_lower, indices, -indices), ~is_lower, start_indices)),
    )
    # Shoelace formula. With each group's first vertex as its origin, cross-group terms are zero.
    x, y = (vertices[name] - vertices[name][start_indices] for name in _XY)
    twice_area = np.add.reduceat(
        x * np.roll(y, -1) - y * np.roll(x, -1), np.flatnonzero(starts)
    )
    return {
        **vertices,
        "corner_no": indices - start_indices + 1,
        "area": twice_area[np.cumsum(starts) - 1] / 2,
    }
