"""Convert tracks to line geometries for GIS tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, is_valid_point
from waytrace.operators.tracks import (
    ORDER_BY_ID,
    POSITION_COLUMNS,
    tracks,
    join_activities,
)
from waytrace.primitives.sequences import BLOCK_COLUMN, overall


def track_lines(
    activities: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``properties, coordinates`` for each activity with at least two valid points.

    Coordinates are in file order. The first DataFrame holds tracks that fit in one row. The second
    holds longer tracks as chunks numbered by ``piece_no``, or is None if no track was split.
    """
    vertices = F.collect_list(
        F.struct("id", F.array("longitude", "latitude").alias("position"))
    )
    coordinates = F.sort_array(vertices)["position"].alias("coordinates")
    properties = F.struct(F.col("id").alias("activity_id"), "user_id", MODE).alias(
        "properties"
    )

    track = tracks(points, ORDER_BY_ID, POSITION_COLUMNS, is_valid_point())
    unsplit_lines = (
        track.whole_groups()
        .groupBy("activity_id")
        .agg(coordinates, F.count("*").alias("n"))
    )
    unsplit_lines = join_activities(
        unsplit_lines.where("n >= 2"), activities, properties
    )
    if not track.is_cut:
        return unsplit_lines, None
    long_tracks = (
        track.cut_groups().scan(n=overall("sum", F.lit(1))).frame.where("n >= 2")
    )
    chunks = long_tracks.groupBy(
        "activity_id", F.col(BLOCK_COLUMN).alias("piece_no")
    ).agg(coordinates)
    return unsplit_lines, join_activities(chunks, activities, properties)
