"""Spatial joins of points and trips against a list of places.

The containment and nearest-place searches are equi-joins on grid cells, so they scale to any number
of places. Spark automatically broadcasts the places side when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.geo import (
    CELL,
    KM_PER_DEGREE,
    coordinates,
    haversine_km,
    position,
)
from waytrace.operators.tracks import (
    ORDER_BY_ID,
    POSITION_COLUMNS,
    get_track_endpoints,
    join_activities,
)
from waytrace.primitives.sizing import broadcast_if_small, prepare_lookup_table
from waytrace.sources.scratch import checkpoint

# Each bounding box is indexed at the finest grid level where it is at most 32 cells wide.
# The cell size is 0.005 * 32**level degrees.
_BOX_CELL_DEGREES = 0.005
_BOX_GRID_RATIO = 32

# The nearest-place search prunes candidates in cells of 0.004 * 2**shift degrees. The first shift
# divides the globe into four cells.
_SEARCH_CELL_DEGREES = 0.004
_SEARCH_SHIFTS = (16, 10, 5, 0)


class PlaceIndex:
    """A spatial index of place bounding boxes, keyed by the grid cells they intersect."""

    def __init__(self, places: DataFrame):
        half_width = F.col("half_width")
        width_in_cells = 2 * half_width / _BOX_CELL_DEGREES
        level = F.greatest(
            F.ceil(F.log(float(_BOX_GRID_RATIO), width_in_cells)) - 1, F.lit(0)
        )

        def explode_cell_range(centre: Column) -> Column:
            return F.explode(
                F.sequence(
                    _cell_index(centre - half_width), _cell_index(centre + half_width)
                )
            )

        cells = checkpoint(
            places.withColumn("level", level.cast("int"))
            .withColumn("cell_x", explode_cell_range(F.col("longitude")))
            .withColumn("cell_y", explode_cell_range(F.col("latitude")))
            .select(
                "level",
                *CELL,
                "place_id",
                F.struct(*POSITION_COLUMNS, "half_width").alias("box"),
            )
        )
        cells_per_level = dict(cells.groupBy("level").count().collect())
        self._levels = sorted(cells_per_level) or [0]
        self._cells = broadcast_if_small(cells, sum(cells_per_level.values()))

    def locate(self, points: DataFrame) -> DataFrame:
        """Join each point to every ``place_id`` strictly containing it. Supports streaming."""
        is_in_bbox = F.lit(True)
        for name in POSITION_COLUMNS:
            is_in_bbox &= F.abs(F.col(name) - F.col("box")[name]) < F.col(
                "box.half_width"
            )
        return (
            points.withColumn("level", F.explode(F.lit(self._levels)))
            .withColumns(
                {
                    "cell_x": _cell_index(F.col("longitude")),
                    "cell_y": _cell_index(F.col("latitude")),
                }
            )
            .join(self._cells, ["level", *CELL])
            .where(is_in_bbox)
            .select(*points.columns, "place_id")
        )


def bounding_boxes(places: DataFrame) -> DataFrame:
    """Return ``place_id, west, south, east, north`` for each place."""
    return places.selectExpr(
        "place_id",
        "longitude - half_width AS west",
        "latitude - half_width AS south",
        "longitude + half_width AS east",
        "latitude + half_width AS north",
    )


def summarise_place_visits(
    activities: DataFrame, points: DataFrame, places: DataFrame
) -> DataFrame:
    """Return point, activity and user counts and first and last visit times for every place."""
    visits = (
        PlaceIndex(places)
        .locate(points)
        .groupBy("place_id", "activity_id")
        .agg(
            F.count("*").alias("n_points"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
        )
    )
    totals = (
        join_activities(visits, activities, "user_id")
        .groupBy("place_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count("*").alias("n_activities"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return places.select("place_id").join(totals, "place_id", "left").fillna(0)


def find_nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Find the place whose centre is nearest to each activity's last usable point.

    The search is exact at any distance; ties go to the lowest ``place_id``.
    """
    latitude, longitude = coordinates("last")
    destinations = checkpoint(
        get_track_endpoints(points, ORDER_BY_ID, min_points=1).select(
            "activity_id",
            F.col("last.id").alias("point_id"),
            latitude,
            longitude,
            F.floor(longitude / _SEARCH_CELL_DEGREES).alias("cell_x"),
            F.floor(latitude / _SEARCH_CELL_DEGREES).alias("cell_y"),
        )
    )
    nearest = F.min(F.struct(haversine_km("centre").alias("distance_km"), "place_id"))
    return (
        destinations.join(
            _candidate_places(destinations.select(CELL).distinct(), places), CELL
        )
        .groupBy("activity_id", "point_id")
        .agg(nearest.alias("nearest"))
        .select("activity_id", "point_id", "nearest.place_id", "nearest.distance_km")
    )


def _candidate_places(cells: DataFrame, places: DataFrame) -> DataFrame:
    """Return the places that could be nearest to some position in each search cell.

    Working from coarse to fine, each cell inherits its parent's candidates. It prunes those whose
    distance to the cell centre exceeds the minimum by more than the cell diameter.
    """
    candidates = (
        places.groupBy(F.struct(*POSITION_COLUMNS).alias("centre"))
        .agg(F.min("place_id").alias("place_id"))
        .withColumn("cell_x", F.explode(F.lit([-1, 0])))
        .withColumn("cell_y", F.explode(F.lit([-1, 0])))
    )
    parent_key = ["parent_x", "parent_y"]
    for parent_shift, shift in zip(_SEARCH_SHIFTS, _SEARCH_SHIFTS[1:]):
        cell_degrees = _SEARCH_CELL_DEGREES * 2**shift
        cell_and_parent_indices = [
            F.shiftright(axis, bits) for bits in (shift, parent_shift) for axis in CELL
        ]
        cell_centre = [
            (F.col(axis) + 0.5) * cell_degrees for axis in ("cell_y", "cell_x")
        ]
        diameter_km = 1.5 * cell_degrees * KM_PER_DEGREE
        candidates = (
            cells.select(cell_and_parent_indices)
            .toDF(*CELL, *parent_key)
            .distinct()
            .join(
                candidates.withColumnsRenamed(dict(zip(CELL, parent_key))), parent_key
            )
            .withColumn("middle", position(*cell_centre))
            .withColumn("km", haversine_km("middle", "centre"))
            .withColumn("closest_km", F.min("km").over(Window.partitionBy(CELL)))
            .where(F.col("km") <= F.col("closest_km") + diameter_km)
            .select(*CELL, "centre", "place_id")
        )
    return prepare_lookup_table(candidates)


def _cell_index(degrees: Column) -> Column:
    return F.floor(
        degrees / (_BOX_CELL_DEGREES * F.pow(F.lit(_BOX_GRID_RATIO), "level"))
    )
