"""Douglas-Peucker simplification of tracks in the longitude-latitude plane.

A *span* is the part of a track between two retained points. The point farthest from the segment
joining them is retained if its distance exceeds the tolerance, splitting the span in two. Spans too
long for one task are split by Spark aggregations until they fit; NumPy handles the resulting spans
and all normal-sized tracks.
"""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.geo import coordinates
from waytrace.operators.tracks import ORDER_BY_ID, POSITION_COLUMNS, build_usable_tracks
from waytrace.primitives.batches import (
    Arrays,
    Kernel,
    mark_group_ends,
    map_groups,
    take,
)
from waytrace.primitives.sequences import Sequences, running_count
from waytrace.primitives.sizing import prepare_lookup_table, max_group_rows
from waytrace.sources.scratch import checkpoint

_COLUMNS = ["id", "activity_id", *POSITION_COLUMNS]
_SCHEMA = "id bigint, activity_id bigint, latitude double, longitude double"

# Skewed splits converge slowly, so each pass raises the maximum span length per task, up to
# this multiple of the usual group row limit.
_MAX_SPAN_FACTOR = 16


def simplify(points: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Return the usable points that preserve each track's shape to within ``tolerance`` degrees."""
    kernel = partial(_douglas_peucker, tolerance)
    tracks = build_usable_tracks(points, ORDER_BY_ID)
    short_tracks = tracks.whole_groups().select(_COLUMNS)
    simplified = map_groups(short_tracks, ["activity_id"], ORDER_BY_ID, kernel, _SCHEMA)
    if tracks.is_cut:
        simplified = simplified.union(
            _simplify_long_tracks(tracks.cut_groups(), tolerance, kernel)
        )
    return simplified


def _simplify_long_tracks(
    tracks: Sequences, tolerance: float, kernel: Kernel
) -> DataFrame:
    max_rows = max_group_rows(tracks.frame.sparkSession)
    points = checkpoint(
        tracks.scan(position=running_count()).rows().select(*_COLUMNS, "position")
    )
    vertex = F.struct("position", "id", *POSITION_COLUMNS)

    def get_span_points(spans: DataFrame) -> DataFrame:
        start_bucket, end_bucket, point_bucket = (
            F.floor(F.col(name) / max_rows)
            for name in ("start.position", "end.position", "position")
        )
        span_buckets = prepare_lookup_table(
            spans.withColumn("stretch", F.explode(F.sequence(start_bucket, end_bucket)))
        )
        return (
            points.withColumn("stretch", point_bucket)
            .join(span_buckets, ["activity_id", "stretch"])
            .where(
                F.col("position").between(
                    F.col("start.position"), F.col("end.position")
                )
            )
        )

    spans = checkpoint(
        points.groupBy("activity_id").agg(
            F.min(vertex).alias("start"),
            F.max(vertex).alias("end"),
            F.lit(False).alias("straight"),
        )
    )
    length = F.col("end.position") - F.col("start.position")
    for n_passes in itertools.count():
        too_long = ~F.col("straight") & (
            length > max_rows * min(1 + n_passes / 2, _MAX_SPAN_FACTOR)
        )
        if spans.where(too_long).isEmpty():
            break
        farthest = F.max(F.struct("offset", -F.col("position"), vertex.alias("vertex")))
        split_spans = (
            get_span_points(spans.where(too_long))
            .withColumn("offset", _segment_distance_column())
            .groupBy("activity_id", "start", "end")
            .agg(farthest.alias("farthest"))
            .select("activity_id", F.inline(_split_span(tolerance)))
        )
        spans = checkpoint(spans.where(~too_long).union(split_spans))

    pending_points = get_span_points(spans.where(~F.col("straight"))).select(
        *_COLUMNS, "start.position"
    )
    simplified = map_groups(
        pending_points, ["activity_id", "position"], ORDER_BY_ID, kernel, _SCHEMA
    )
    endpoints = spans.select("activity_id", F.inline(F.array("start", "end"))).select(
        _COLUMNS
    )
    return simplified.union(endpoints).dropDuplicates(["id"])


def _split_span(tolerance: float) -> Column:
    def build_span(start: str, end: str, is_straight: bool) -> Column:
        endpoints = F.col(start).alias("start"), F.col(end).alias("end")
        return F.struct(*endpoints, F.lit(is_straight).alias("straight"))

    subspans = F.array(
        build_span("start", "farthest.vertex", False),
        build_span("farthest.vertex", "end", False),
    )
    unsplit = F.array(build_span("start", "end", True))
    return F.when(F.col("farthest.offset") > tolerance, subspans).otherwise(unsplit)


def _segment_distance_column() -> Column:
    """Return the point-to-segment distance as a column expression.

    This mirrors ``_segment_distances`` operation for operation, so both break ties identically.
    """
    (y, x), (y0, x0), (y1, x1) = coordinates(), coordinates("start"), coordinates("end")
    x, y, dx, dy = x - x0, y - y0, x1 - x0, y1 - y0
    projection = F.try_divide(x * dx + y * dy, dx * dx + dy * dy)
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    x, y = x - projection * dx, y - projection * dy
    return F.sqrt(x * x + y * y)


def _segment_distances(
    points: Arrays, indices: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return each indexed point's distance to the segment joining rows ``start`` and ``end``."""
    xs, ys = points["longitude"], points["latitude"]
    x = xs[indices] - xs[start]
    y = ys[indices] - ys[start]
    dx, dy = xs[end] - xs[start], ys[end] - ys[start]
    length_sq = dx * dx + dy * dy
    projection = np.divide(
        x * dx + y * dy, length_sq, out=np.zeros_like(x), where=length_sq > 0
    ).clip(0, 1)
    x, y = x - projection * dx, y - projection * dy
    return np.sqrt(x * x + y * y)


def _douglas_peucker(tolerance: float, points: Arrays, starts: np.ndarray) -> Arrays:
    """Simplify all tracks in the batch together, splitting pending spans one level at a time."""
    keep_mask = starts | mark_group_ends(starts)
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        vertices = np.flatnonzero(keep_mask)
        next_vertex = np.searchsorted(vertices, candidates)
        distances = _segment_distances(
            points, candidates, vertices[next_vertex - 1], vertices[next_vertex]
        )
        is_span_start = np.diff(next_vertex, prepend=-1) > 0
        span_ids = np.cumsum(is_span_start) - 1
        max_distances = np.maximum.reduceat(distances, np.flatnonzero(is_span_start))[
            span_ids
        ]
        needs_split = max_distances > tolerance
        farthest = np.flatnonzero(needs_split & (distances == max_distances))
        keep_mask[candidates[farthest[np.diff(span_ids[farthest], prepend=-1) > 0]]] = (
            True
        )
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return take(points, keep_mask)
