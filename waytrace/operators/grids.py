"""Aggregate flows, frequent locations, speeds and densities by grid cell or map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.conventions import has_mode, known_altitude
from waytrace.functions.geo import (
    CELL,
    CELL_DEGREES,
    grid_cell,
    has_valid_coordinates,
    web_tile,
)
from waytrace.functions.times import seconds_between
from waytrace.operators.tracks import (
    ORDER_BY_TIME,
    POSITION_COLUMNS,
    compute_timed_steps,
    get_track_endpoints,
    trip_ends,
    join_activities,
    with_user_id,
)
from waytrace.primitives.groups import median, compute_median_bounds
from waytrace.sources.scratch import checkpoint

ROAD_MODES = ("bus", "car", "taxi")

# Web Mercator tiles end a little beyond this latitude.
_MAX_TILE_LATITUDE = 85.0


def origin_destination_flows(
    activities: DataFrame, points: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Return trip count, user count and exact median travel time per origin-destination pair."""
    flow_keys = ["from_x", "from_y", "to_x", "to_y"]
    trips = checkpoint(
        join_activities(
            get_track_endpoints(points, ORDER_BY_TIME), activities, "user_id"
        ).select(
            *grid_cell(cell_degrees, "first", "from"),
            *grid_cell(cell_degrees, "last", "to"),
            "user_id",
            seconds_between("first.date_time", "last.date_time").alias("seconds"),
        )
    )
    user_counts = trips.groupBy(flow_keys).agg(
        F.count_distinct("user_id").alias("n_users")
    )
    median_bounds = compute_median_bounds(
        trips, flow_keys, "seconds", sizes=trips.groupBy(flow_keys).count()
    )
    return median_bounds.join(user_counts, flow_keys).select(
        *flow_keys,
        F.col("n").alias("n_activities"),
        "n_users",
        median().alias("median_seconds"),
    )


def frequent_locations(
    activities: DataFrame,
    points: DataFrame,
    k: int = 3,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Return each user's top ``k`` cells by trip endpoint count, with their share of the total."""
    endpoint_counts = (
        with_user_id(trip_ends(points), activities)
        .groupBy("user_id", *grid_cell(cell_degrees))
        .agg(F.count("*").alias("n_ends"))
    )
    # After the aggregation a user has one row per cell, regardless of their trip count.
    user_window = Window.partitionBy("user_id")
    return endpoint_counts.select(
        "user_id",
        F.row_number()
        .over(user_window.orderBy(F.desc("n_ends"), *CELL))
        .alias("location_no"),
        *CELL,
        "n_ends",
        (F.col("n_ends") / F.sum("n_ends").over(user_window)).alias("share"),
    ).where(F.col("location_no") <= k)


def cell_speeds(
    activities: DataFrame, points: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Return the exact median road speed, grouped by each step's starting cell and hour of day."""
    speeds = compute_timed_steps(
        points, of=activities.where(has_mode(*ROAD_MODES))
    ).select(
        *grid_cell(cell_degrees, "previous"),
        F.hour("previous.date_time").alias("hour"),
        "kmh",
    )
    return compute_median_bounds(speeds, [*CELL, "hour"], "kmh").select(
        *CELL, "hour", F.col("n").alias("n_steps"), median().alias("median_kmh")
    )


def density_tiles(points: DataFrame, max_zoom: int = 16) -> DataFrame:
    """Return point count and mean known altitude per web map tile at each zoom up to ``max_zoom``.

    Points are aggregated only at ``max_zoom``; lower zoom levels are rolled up from those tiles.
    """
    max_zoom_tiles = (
        points.where(has_valid_coordinates(_MAX_TILE_LATITUDE))
        .groupBy(*web_tile(max_zoom))
        .agg(
            F.count("*").alias("n_points"),
            F.count(known_altitude()).alias("n_altitudes"),
            F.sum(known_altitude().cast("double")).alias("altitude_sum"),
        )
    )
    ancestor_coords = [
        F.call_function("shiftright", F.col(axis), max_zoom - F.col("zoom")).alias(axis)
        for axis in ("tile_x", "tile_y")
    ]
    return (
        max_zoom_tiles.withColumn("zoom", F.explode(F.lit(list(range(max_zoom + 1)))))
        .groupBy("zoom", *ancestor_coords)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.try_divide(F.sum("altitude_sum"), F.sum("n_altitudes")).alias(
                "mean_altitude"
            ),
        )
    )


def sample_per_cell(
    points: DataFrame,
    per_cell: int = 50,
    cell_degrees: float = CELL_DEGREES,
    seed: int = 0,
) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``per_cell`` points from each cell.

    The points with the lowest id hashes are selected. Spark pushes rank limits (up to 1000 by
    default) down to the map tasks, so a dense cell is reduced before the shuffle.
    """
    gridded = points.where(has_valid_coordinates()).select(
        *grid_cell(cell_degrees), "id", *POSITION_COLUMNS, "altitude"
    )
    cell_window = Window.partitionBy(CELL)
    hash_rank = F.row_number().over(
        cell_window.orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    )
    return (
        gridded.withColumn("lot", hash_rank)
        .where(F.col("lot") <= per_cell)
        .withColumn("sample_no", F.row_number().over(cell_window.orderBy("id")))
        .join(gridded.groupBy(CELL).agg(F.count("*").alias("cell_points")), CELL)
        .select(*CELL, "sample_no", "cell_points", "id", *POSITION_COLUMNS, "altitude")
    )
