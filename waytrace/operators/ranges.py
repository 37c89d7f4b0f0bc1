"""Compute each user's geographic range as the convex hull of their positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.operators.tracks import with_user_id
from waytrace.primitives.hulls import (
    compute_convex_hulls,
    reduce_hull_candidates,
    prune_hull_points_locally,
)

# Coordinates are integer microdegrees so that orientation tests are exact.
UNITS_PER_DEGREE = 1_000_000
_KM_PER_UNIT = 111.195 / UNITS_PER_DEGREE


def user_ranges(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``user_id, corner_no, x, y, area_km2`` per hull vertex of each user's valid points.

    Vertices are numbered from 1, anticlockwise from the minimum (x, y). Western longitudes are
    shifted by 360 degrees if that narrows the user's range. This is only known at the end, so each
    hemisphere is pruned separately. Only each activity's hull vertices are joined to their user.
    """
    x, y = (
        F.round(F.col(c) * UNITS_PER_DEGREE).cast("bigint")
        for c in ("longitude", "latitude")
    )
    positions = points.select("activity_id", x.alias("x"), y.alias("y"))
    pruned = prune_hull_points_locally(
        positions.withColumn("west", F.col("x") < 0), ["activity_id", "west"]
    )
    candidates = reduce_hull_candidates(
        with_user_id(pruned, activities), ["user_id", "west"]
    )

    x, user_window = F.col("x"), Window.partitionBy("user_id")
    wrapped_x = F.when(F.col("west"), x + 360 * UNITS_PER_DEGREE).otherwise(x)
    original_span, wrapped_span = (
        F.max(v).over(user_window) - F.min(v).over(user_window) for v in (x, wrapped_x)
    )
    candidates = candidates.withColumn(
        "x", F.when(wrapped_span < original_span, wrapped_x).otherwise(x)
    )
    mid_latitude = (
        (F.min("y").over(user_window) + F.max("y").over(user_window))
        / 2
        / UNITS_PER_DEGREE
    )
    area = F.col("area") * _KM_PER_UNIT**2 * F.cos(F.radians(mid_latitude))
    return (
        compute_convex_hulls(candidates, ["user_id"])
        .withColumn("area_km2", area)
        .drop("area")
    )


def build_range_polygons(vertices: DataFrame) -> DataFrame:
    """Return ``user_id, area_km2, rings`` per range, using the same polygon format as zones."""
    degrees = [
        (F.col(axis) / UNITS_PER_DEGREE).alias(name)
        for axis, name in zip("xy", ("longitude", "latitude"))
    ]
    vertex = F.struct("corner_no", F.struct(*degrees).alias("position"))
    ring = F.sort_array(F.collect_list(vertex))["position"]
    return vertices.groupBy("user_id", "area_km2").agg(F.array(ring).alias("rings"))
