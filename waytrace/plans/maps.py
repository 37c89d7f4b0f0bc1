"""Geospatial jobs that analyse the store at ``source`` by place, grid cell and map tile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.functions.conventions import is_valid_point
from waytrace.functions.geo import CELL_DEGREES
from waytrace.operators import (
    contours,
    geofences,
    grids,
    places,
    questions,
    ranges,
    sketches,
)
from waytrace.operators.cleaning import KEPT, classify_points
from waytrace.operators.questions import (
    LANDMARK_HALF_WIDTH,
    LANDMARK_LATITUDE,
    LANDMARK_LONGITUDE,
)
from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.schema import ACTIVITIES, PLACES, TRACKPOINTS, ZONES
from waytrace.sources import clustered, partitions
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import checkpoint, new_scratch_path
from waytrace.sources.store import TableStore, read_tables


def place_visits(
    spark: SparkSession,
    source: str,
    places_from: str | None = None,
    clustered_from: str | None = None,
) -> DataFrame:
    """Count the points, activities and visitors for each place in the ``places`` table.

    If ``clustered_from`` is set to a ``cluster_by_location`` target, only that snapshot's row
    groups near the places are read. Counts then reflect the points as of the snapshot.
    """
    places_df = TableStore(spark, places_from or source).read(PLACES)
    activities, points = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    if clustered_from:
        clustered_points = clustered.read_clustered(spark, clustered_from)
        points = clustered.prefilter_by_boxes(
            clustered_points, places.bounding_boxes(places_df)
        )
    return places.summarise_place_visits(activities, points, places_df)


def geofence_visits(
    spark: SparkSession,
    source: str,
    zones_from: str | None = None,
    clustered_from: str | None = None,
) -> DataFrame:
    """Find each track's visits to the geofence polygons in the ``zones`` table.

    If ``clustered_from`` is set to a ``cluster_by_location`` target, that snapshot is used to find
    the tracks that enter a zone. Only their store partitions are read and their points sorted.
    Tracks loaded after the snapshot was created are missed in that case.
    """
    store = TableStore(spark, source)
    zones = TableStore(spark, zones_from or source).read(ZONES)
    if not clustered_from:
        return geofences.find_zone_visits(store.read(TRACKPOINTS), zones)
    clustered_points = clustered.read_clustered(spark, clustered_from).where(
        is_valid_point()
    )
    candidate_points = clustered.prefilter_by_boxes(
        clustered_points, geofences.bounding_boxes(zones)
    )
    activity_ids = prepare_lookup_table(
        geofences.locate(candidate_points, zones).select("activity_id").distinct()
    )
    points = store.read_parts(
        TRACKPOINTS, partitions.get_candidate_parts(store, TRACKPOINTS, activity_ids)
    )
    return geofences.find_zone_visits(
        points.join(activity_ids, "activity_id", "left_semi"), zones
    )


def cluster_by_location(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    row_group_rows: int = clustered.ROW_GROUP_ROWS,
) -> DataFrame:
    """Snapshot the points to ``<target>/clustered_points``, clustered for spatial queries."""
    target = target or new_scratch_path(spark, "clustered")
    clustered.write_clustered(
        *read_tables(spark, source, TRACKPOINTS), target, row_group_rows
    )
    return clustered.read_clustered(spark, target)


def search_clustered_points(
    spark: SparkSession,
    source: str,
    clustered_from: str | None = None,
    latitude: float = LANDMARK_LATITUDE,
    longitude: float = LANDMARK_LONGITUDE,
    half_width: float = LANDMARK_HALF_WIDTH,
) -> DataFrame:
    """Run ``users_in_box`` on a clustered snapshot, skipping row groups outside the bounding box.

    ``clustered_from`` is a ``cluster_by_location`` target. If omitted, a snapshot is created first.
    """
    if clustered_from:
        points = clustered.read_clustered(spark, clustered_from)
    else:
        points = cluster_by_location(spark, source)
    box = latitude, longitude, half_width
    candidate_points = clustered.prefilter_by_box(points, *box)
    return questions.users_in_box(
        *read_tables(spark, source, ACTIVITIES), candidate_points, *box
    )


def altitude_contours(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cell_degrees: float = 0.005,
    interval: int = 20,
) -> DataFrame:
    """Trace elevation contour lines and save their vertices to ``<target>/contour_vertices``."""
    elevations = contours.estimate_ground_heights(
        *read_tables(spark, source, TRACKPOINTS), cell_degrees
    )
    contour_result = contours.trace_contours(elevations, cell_degrees, interval)
    save_result(contour_result.vertices, target, "contour_vertices")
    return contour_result.lines


def user_ranges(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Outline each user's cleaned positions in ``<target>/user_ranges``, and list the corners."""
    activities, points = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    cleaned_points = classify_points(points).where(F.col("status") == KEPT)
    vertices = checkpoint(ranges.user_ranges(activities, cleaned_points))
    save_result(ranges.build_range_polygons(vertices), target, "user_ranges")
    return vertices


def nearest_place(
    spark: SparkSession, source: str, places_from: str | None = None
) -> DataFrame:
    """Match each trip's destination to the nearest place in the ``places`` table."""
    places_df = TableStore(spark, places_from or source).read(PLACES)
    return places.find_nearest_place(
        *read_tables(spark, source, TRACKPOINTS), places_df
    )


def origin_destination_flows(
    spark: SparkSession, source: str, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Build a grid cell origin-destination matrix of trips, users and median travel times."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return grids.origin_destination_flows(*tables, cell_degrees)


def frequent_locations(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Find each user's top ``k`` locations based on their trip endpoints."""
    return grids.frequent_locations(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS), k
    )


def cell_speeds(
    spark: SparkSession, source: str, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Compute the median road traffic speed per grid cell and hour of day."""
    return grids.cell_speeds(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS), cell_degrees
    )


def density_tiles(
    spark: SparkSession, source: str, target: str | None = None, max_zoom: int = 16
) -> DataFrame:
    """Save heat map tiles to ``<target>/tiles``, partitioned by zoom level."""
    tiles = grids.density_tiles(*read_tables(spark, source, TRACKPOINTS), max_zoom)
    return save_result(tiles, target, "tiles", partition_by=["zoom"])


def sample_points_for_plot(
    spark: SparkSession, source: str, per_cell: int = 50, seed: int = 0
) -> DataFrame:
    """Downsample points for plotting, stratified by grid cell so sparse areas stay visible."""
    return grids.sample_per_cell(
        *read_tables(spark, source, TRACKPOINTS), per_cell, seed=seed
    )


def approx_cell_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each grid cell's distinct visitor count, per year and overall."""
    return sketches.estimate_cell_visitors(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def approx_speed_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate speed quantiles for each transport mode."""
    return sketches.estimate_speed_quantiles(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def approx_busiest_cells(
    spark: SparkSession, source: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: small grid cells that contain a large share of all points."""
    return sketches.find_frequent_cells(
        *read_tables(spark, source, TRACKPOINTS), min_share
    )
