"""Network analysis jobs over the users, routes and regions in the store at ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waytrace.operators import (
    corridors,
    encounters,
    map_matching,
    networks,
    routes,
    streets,
)
from waytrace.operators.encounters import MEETING_KM, MEETING_SECONDS
from waytrace.operators.map_matching import MatchRules
from waytrace.operators.questions import LANDMARK_LATITUDE, LANDMARK_LONGITUDE
from waytrace.schema import ACTIVITIES, STREET_SEGMENTS, TRACKPOINTS
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import new_scratch_path
from waytrace.sources.store import read_tables


def user_encounters(
    spark: SparkSession,
    source: str,
    max_km: float = MEETING_KM,
    max_seconds: int = MEETING_SECONDS,
) -> DataFrame:
    """Find pairs of users recorded within ``max_km`` and ``max_seconds`` of each other."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return encounters.summarise_user_encounters(*tables, max_km, max_seconds)


def companion_groups(spark: SparkSession, source: str, min_days: int = 2) -> DataFrame:
    """Group users into connected components linked by encounters on at least ``min_days`` days."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return encounters.find_companion_groups(*tables, min_days)


def approx_similar_routes(
    spark: SparkSession, source: str, min_similarity: float = 0.6
) -> DataFrame:
    """Match each trip to another user's trip with a similar route."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return routes.find_similar_routes(*tables, min_similarity)


def frequent_routes(spark: SparkSession, source: str, min_users: int = 5) -> DataFrame:
    """Mine frequent sequences of grid cells shared by at least ``min_users`` users."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return corridors.find_frequent_routes(*tables, min_users)


def hotspot_regions(spark: SparkSession, source: str, min_ends: int = 3) -> DataFrame:
    """Find connected regions with a high density of trip endpoints."""
    return networks.find_hotspot_regions(
        *read_tables(spark, source, TRACKPOINTS), min_ends
    )


def rank_locations(spark: SparkSession, source: str, iterations: int = 20) -> DataFrame:
    """Rank grid cells by PageRank over the cell transition graph."""
    return networks.rank_locations(*read_tables(spark, source, TRACKPOINTS), iterations)


def travel_time_map(
    spark: SparkSession,
    source: str,
    latitude: float = LANDMARK_LATITUDE,
    longitude: float = LANDMARK_LONGITUDE,
) -> DataFrame:
    """Compute the shortest observed travel time from a landmark to every reachable cell."""
    return networks.travel_time_map(
        *read_tables(spark, source, TRACKPOINTS), latitude, longitude
    )


def infer_street_network(
    spark: SparkSession, source: str, target: str | None = None, min_trips: int = 3
) -> DataFrame:
    """Infer the street network from GPS tracks, with the traffic on each street.

    Saves ``streets``, ``junctions`` and ``courses`` under ``target`` and returns the streets.
    """
    target = target or new_scratch_path(spark, "streets")
    network = streets.infer_network(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS), min_trips
    )
    save_result(network.junctions, target, "junctions")
    save_result(network.courses, target, "courses")
    return save_result(network.streets, target, "streets")


def match_tracks_to_streets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    streets_from: str | None = None,
    radius_km: float = MatchRules.radius_km,
    max_way_km: float = MatchRules.max_way_km,
) -> DataFrame:
    """Map-match each track to ``street_segments`` and compute its distance along the network.

    Saves ``matched_points`` and the per-activity totals, ``street_distances``, under ``target``.
    """
    target = target or new_scratch_path(spark, "matching")
    (points_df,) = read_tables(spark, source, TRACKPOINTS)
    (segments_df,) = read_tables(spark, streets_from or source, STREET_SEGMENTS)
    rules = MatchRules(radius_km, max_way_km=max_way_km)
    matched_df = map_matching.match_to_streets(points_df, segments_df, rules)
    matched_df = save_result(matched_df, target, "matched_points")
    save_result(map_matching.street_distances(matched_df), target, "street_distances")
    return matched_df.drop("segment_id")
