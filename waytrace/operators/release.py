"""Mask tracks for release: pseudonymise users, coarsen points, flag private or rare locations."""

from __future__ import annotations

import hashlib
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.geo import (
    CELL,
    EARTH_RADIUS_KM,
    FINE_CELL_DEGREES,
    grid_cell,
    km_from_position,
)
from waytrace.functions.times import MINUTE, from_epoch, to_epoch
from waytrace.operators.tracks import (
    ORDER_BY_ID,
    POSITION_COLUMNS,
    get_user_points,
    get_track_endpoints,
    with_user_id,
)
from waytrace.primitives.groups import join_lookup_uncached, union_all
from waytrace.primitives.sizing import broadcast_if_small, prepare_lookup_table
from waytrace.sources.scratch import checkpoint

RELEASE_COLUMNS = ["pseudonym", *CELL, "date_time"]

_AXES = ["x", "y", "z"]
_USER_POSITION_KEY = ["user_id", *POSITION_COLUMNS]
_SHA_BLOCK_BYTES = 64

# Cube side lengths as multiples of the privacy radius: one for the spatial index that joins points
# to endpoint clusters, and one for each successively finer clustering level.
_SEARCH_SIDE = 4
_CLUSTER_SIDES = (1 / 2, 1 / 16, 1 / 128, 1 / 1024)
_ROUNDING_KM = 1e-9


def mask_points(
    activities: DataFrame,
    points: DataFrame,
    secret: str,
    radius_km: float = 0.2,
    min_users: int = 3,
) -> DataFrame:
    """Return ``point_id``, ``RELEASE_COLUMNS`` and ``reason`` for each usable point with a user.

    The reason is null if the point may be published. It is ``private_spot`` within ``radius_km`` of
    any of the user's track endpoints, and ``rare_cell`` if fewer than ``min_users`` users have
    non-private points in the cell.
    """
    track_ends = with_user_id(
        get_track_endpoints(points, ORDER_BY_ID, min_points=1), activities
    )
    endpoints = track_ends.select("user_id", F.inline(F.array("first", "last"))).select(
        _USER_POSITION_KEY
    )
    user_points = get_user_points(points, activities).select(
        "id", "date_time", *_USER_POSITION_KEY
    )
    flagged = _flag_private_points(
        user_points, checkpoint(endpoints.distinct()), radius_km
    )
    user_counts = (
        flagged.where("NOT private")
        .groupBy(CELL)
        .agg(F.count_distinct("user_id").alias("n"))
    )
    publishable_cells = prepare_lookup_table(user_counts.where(F.col("n") >= min_users))
    return flagged.join(publishable_cells, CELL, "left").select(
        F.col("id").alias("point_id"),
        pseudonym(F.col("user_id"), secret).alias("pseudonym"),
        *CELL,
        from_epoch(F.floor(to_epoch("date_time") / MINUTE) * MINUTE).alias("date_time"),
        F.when(F.col("private"), "private_spot")
        .when(F.isnull("n"), "rare_cell")
        .alias("reason"),
    )


def pseudonym(identifier: Column, secret: str) -> Column:
    """Return the hex HMAC-SHA-256. With so few user ids, an unkeyed hash could be brute-forced."""
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _SHA_BLOCK_BYTES else key

    def keyed_hash(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_SHA_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    return keyed_hash(0x5C, F.unhex(keyed_hash(0x36, identifier.cast("binary"))))


def _flag_private_points(
    points: DataFrame, endpoints: DataFrame, radius_km: float
) -> DataFrame:
    """Assign each point a grid cell and flag it ``private`` if near one of its user's endpoints.

    Each point is compared with a bounded number of clusters, however many trips end nearby. It is
    private if a cluster's representative endpoint is within the radius, and public if it is outside
    every cluster's ``reach``. Only the remaining boundary points need refinement.
    """
    cluster_index = checkpoint(_index_clusters_by_cube(endpoints, radius_km))
    n_clusters = cluster_index.agg(F.sum(F.size("clusters"))).first()[0] or 0
    is_unresolved = ~F.col("private") & (F.array_size("clusters") > 0)
    refinement_input = F.when(
        is_unresolved,
        F.struct(*POSITION_COLUMNS, F.col("clusters.cube").alias("cubes")),
    )
    classified = checkpoint(
        points.withColumn("cube", _cube_index(_SEARCH_SIDE * radius_km))
        .join(
            broadcast_if_small(cluster_index, n_clusters), ["user_id", "cube"], "left"
        )
        .withColumns(_cartesian_coordinates())
        .withColumn("clusters", F.filter("clusters", _may_be_near))
        .withColumn(
            "private",
            F.exists("clusters", lambda cluster: _is_near(cluster, radius_km)),
        )
        .fillna(False, "private")
        .withColumn("doubt", refinement_input)
        .select(
            "id",
            "user_id",
            *grid_cell(FINE_CELL_DEGREES),
            "date_time",
            "private",
            "doubt",
        )
    )
    boundary = (
        classified.where(F.isnotnull("doubt")).select("*", "doubt.*").drop("private")
    )
    boundary = boundary.join(
        _resolve_boundary_positions(boundary, endpoints, radius_km),
        _USER_POSITION_KEY,
        "left",
    )
    resolved = classified.where(F.isnull("doubt")).drop("doubt")
    return resolved.union(
        checkpoint(boundary.fillna(False, "private").select(resolved.columns))
    )


def _index_clusters_by_cube(endpoints: DataFrame, radius_km: float) -> DataFrame:
    """Collect, per user and ``cube``, the coarsest ``clusters`` whose reach overlaps the cube.

    A 3D Cartesian grid needs no special handling at the antimeridian or the poles.
    """
    side_km = _SEARCH_SIDE * radius_km
    bounding_radius = F.col("cluster.reach")
    clusters = _cluster_spots(
        endpoints, ["user_id"], _cube_index(_CLUSTER_SIDES[0] * radius_km), radius_km
    )
    for axis in _AXES:
        bounds = (
            F.floor((F.col("cluster")[axis] + sign * bounding_radius) / side_km)
            for sign in (-1, 1)
        )
        clusters = clusters.withColumn(axis, F.explode(F.sequence(*bounds)))
    per_cube = clusters.groupBy("user_id", F.struct(*_AXES).alias("cube"))
    return per_cube.agg(F.collect_list("cluster").alias("clusters"))


def _resolve_boundary_positions(
    unresolved: DataFrame, endpoints: DataFrame, radius_km: float
) -> DataFrame:
    """Return the distinct ``unresolved`` positions near an endpoint in one of their ``cubes``.

    Each pass subdivides the remaining candidate clusters, narrowing the unresolved boundary. The
    final pass checks individual endpoints.
    """
    levels = [
        *[_cube_index(side * radius_km) for side in _CLUSTER_SIDES],
        F.struct(*POSITION_COLUMNS),
    ]
    cluster, matches = F.col("cluster"), []
    for coarse, fine in pairwise(levels):
        subclusters = _cluster_spots(
            endpoints.withColumn("cube", coarse), ["user_id", "cube"], fine, radius_km
        )
        candidates = unresolved.select(
            *_USER_POSITION_KEY, F.explode("cubes").alias("cube")
        )
        classified = checkpoint(
            join_lookup_uncached(
                candidates.withColumns(_cartesian_coordinates()),
                subclusters,
                ["user_id", "cube"],
                POSITION_COLUMNS,
            )
            .where(_may_be_near(cluster))
            .groupBy(_USER_POSITION_KEY)
            .agg(
                F.max(_is_near(cluster, radius_km)).alias("private"),
                F.collect_set("cluster.cube").alias("cubes"),
            )
        )
        matches.append(classified.where("private").drop("cubes"))
        if (unresolved := classified.where("NOT private")).isEmpty():
            break
    return union_all(matches)


def _cluster_spots(
    endpoints: DataFrame, keys: list[str], cube: Column, radius_km: float
) -> DataFrame:
    """Aggregate endpoints into one ``cluster`` per combination of ``keys`` and ``cube``.

    Each cluster holds its cube, a representative endpoint (``spot``), a centre and a bounding
    radius (``reach``). No point outside that radius is within ``radius_km`` of its endpoints.
    """
    centre = [((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in _AXES]
    diagonal = F.sqrt(sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in _AXES))
    bounding_radius = (radius_km + _ROUNDING_KM + diagonal / 2).alias("reach")
    cluster = F.struct(F.col("own").alias("cube"), "spot", *_AXES, "reach")
    return (
        endpoints.withColumns({"own": cube, **_cartesian_coordinates()})
        .groupBy(*keys, "own")
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("spot"), *centre, bounding_radius)
        .select(*keys, cluster.alias("cluster"))
    )


def _may_be_near(cluster: Column) -> Column:
    """Check whether any endpoint in the cluster could be within the privacy radius.

    Chord distance never exceeds great-circle distance, so there are no false negatives.
    """
    x, y, z = (
        (F.col(axis) - cluster[axis]) * (F.col(axis) - cluster[axis]) for axis in _AXES
    )
    return F.sqrt(x + y + z) <= cluster["reach"]


def _is_near(cluster: Column, radius_km: float) -> Column:
    return km_from_position(cluster["spot"]) <= radius_km


def _cube_index(side_km: float) -> Column:
    return F.struct(
        *[
            F.floor(km / side_km).alias(axis)
            for axis, km in _cartesian_coordinates().items()
        ]
    )


def _cartesian_coordinates() -> dict[str, Column]:
    """Convert the row's position to Earth-centred Cartesian coordinates in kilometres."""
    latitude, longitude = map(F.radians, POSITION_COLUMNS)
    cos_latitude = F.cos(latitude)
    unit_vector = (
        cos_latitude * F.cos(longitude),
        cos_latitude * F.sin(longitude),
        F.sin(latitude),
    )
    return {
        axis: EARTH_RADIUS_KM * component for axis, component in zip(_AXES, unit_vector)
    }
