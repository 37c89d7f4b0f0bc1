"""Street network inference from GPS tracks.

1. Rasterize every step onto a grid of about 30 metres, giving long steps less weight.
2. In each tile, detect density ridges and skeletonize them into centre lines.
3. Group branch points and endpoints into *junctions*, and the cells between them into *streets*.
4. Count a trip as traffic on a street if it covers at least half of that street.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, has_mode, is_valid_point
from waytrace.functions.geo import (
    CELL,
    cell_key,
    unpack_cell_key,
    haversine_km,
    position,
)
from waytrace.operators.cleaning import MAX_KMH
from waytrace.operators.networks import link_adjacent_cells
from waytrace.operators.tracks import (
    ORDER_BY_ID,
    GPS_FIX_COLUMNS,
    POSITION_COLUMNS,
    filter_timed_steps,
    tracks,
    join_activities,
    with_steps,
)
from waytrace.primitives import rasters
from waytrace.primitives.batches import Arrays, map_groups
from waytrace.primitives.graphs import connected_components
from waytrace.primitives.groups import (
    join_lookup_uncached,
    apply_bloom_filter,
    with_group_aggregates,
)
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import checkpoint

OFF_STREET_MODES = ("airplane", "boat", "subway", "train")

STREET_CELL_DEGREES = 0.0003

# A longer step may have missed a turn, so its weight decays with the square of its length.
_MAX_RELIABLE_STEP_KM = 0.4
_FULL_WEIGHT = 1000

# A step explodes into several cells, so it counts as this many rows when sizing tasks.
_ROWS_PER_STEP = 4
# Side length, in cells, of the square patches used as the join key between trips and streets.
_PATCH_CELLS = 16

_BACKGROUND_RADIUS = 4
_BACKGROUND_RATIO = 3.0
_THINNING_PASSES = 3
_SPUR_CELLS = 3

# Tile overlap: the combined radius of the raster operations in `_centre_lines_kernel`.
_TILE_MARGIN = _BACKGROUND_RADIUS + 2 + 4 * _THINNING_PASSES + _SPUR_CELLS + 4 + 1
_TILE_KEYS = ["tile_x", "tile_y"]


@dataclass(frozen=True)
class StreetNetwork:
    """Streets with their endpoints, length and traffic; junctions; and the cells along each street."""

    streets: DataFrame
    junctions: DataFrame
    courses: DataFrame


def infer_network(
    activities: DataFrame, points: DataFrame, min_trips: int = 3, tile_cells: int = 256
) -> StreetNetwork:
    """Infer the network of streets used by at least ``min_trips`` trips."""
    street_activities = activities.where(F.isnull(MODE) | ~has_mode(*OFF_STREET_MODES))
    trip_cells = save_result(
        _rasterize_trips(street_activities, points), None, "passages"
    )
    density = trip_cells.groupBy("node").agg(F.sum("ink").alias("count"))
    lines = checkpoint(
        _extract_centre_lines(density, min_trips * _FULL_WEIGHT, tile_cells)
    )

    junction_nodes, street_nodes = (
        lines.where(F.col("is_junction") == is_junction)
        for is_junction in (True, False)
    )
    components = connected_components(
        link_adjacent_cells(junction_nodes).union(link_adjacent_cells(street_nodes))
    )
    aggregates = {"part": (F.min, "node"), "n_cells": (F.sum, F.lit(1))}
    cells = with_group_aggregates(
        lines.join(components, "node"), ["component"], ["node"], **aggregates
    )
    cells = checkpoint(cells)
    street_cells = cells.where("NOT is_junction").selectExpr(
        "node", "part AS street_id", "n_cells"
    )
    junctions = (
        cells.where("is_junction")
        .groupBy(F.col("part").alias("junction_id"))
        .agg(
            *[
                F.avg(value).alias(name)
                for name, value in zip(
                    POSITION_COLUMNS, _cell_centre_coordinates("node")
                )
            ]
        )
    )
    streets = _compute_street_geometry(street_cells, cells)
    for end in ("from", "to"):
        endpoints = junctions.toDF(
            f"{end}_junction", *[f"{end}_{name}" for name in POSITION_COLUMNS]
        )
        streets = streets.join(endpoints, f"{end}_junction", "left")
    streets = streets.join(
        _aggregate_street_traffic(street_cells, trip_cells, activities),
        "street_id",
        "left",
    )
    id_columns = ["street_id", "from_junction", "to_junction"]
    streets = streets.select(
        *id_columns, *[name for name in streets.columns if name not in id_columns]
    )
    street_coordinates = street_cells.select(
        "street_id", *_cell_centre_coordinates("node")
    ).toDF("street_id", *POSITION_COLUMNS)
    return StreetNetwork(
        streets.fillna(0, ["n_trips", "n_users"]), junctions, street_coordinates
    )


def _rasterize_trips(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``activity_id, node, kmh`` and the weight ``ink`` for each cell a trip crosses.

    Steps faster than any plausible ground speed are dropped as GPS errors.
    """
    latitude, longitude = (F.col(f"previous.{name}") for name in POSITION_COLUMNS)
    latitude_delta = F.col("latitude") - latitude
    longitude_delta = _wrap_longitude(F.col("longitude") - longitude)
    n_cells = F.ceil(
        F.greatest(F.abs(latitude_delta), F.abs(longitude_delta)) / STREET_CELL_DEGREES
    )
    # Cells become very narrow near the poles, so cap sampling at one sample per metre.
    n_samples = F.greatest(F.least(n_cells, F.ceil(1000 * F.col("km"))), F.lit(1))
    fraction = F.col("sample") / F.col("n_samples")
    interpolated = (
        _wrap_longitude(longitude + fraction * longitude_delta),
        latitude + fraction * latitude_delta,
    )
    node = cell_key(
        *[F.floor(degrees / STREET_CELL_DEGREES) for degrees in interpolated]
    )
    weight = F.ceil(
        _FULL_WEIGHT
        / F.pow(F.greatest(F.col("km") / _MAX_RELIABLE_STEP_KM, F.lit(1.0)), 2)
    )
    trips = tracks(
        points, ORDER_BY_ID, GPS_FIX_COLUMNS, is_valid_point(), of=activities
    )
    return (
        filter_timed_steps(
            with_steps(trips.in_bounded_tasks(_ROWS_PER_STEP * points.count())).rows()
        )
        .where(F.col("kmh") <= MAX_KMH)
        .withColumn("n_samples", n_samples)
        .withColumn("sample", F.explode(F.sequence(F.lit(1), "n_samples")))
        .groupBy("activity_id", node.alias("node"))
        .agg(F.max("kmh").alias("kmh"), F.max(weight).alias("ink"))
    )


def _wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to the range [-180, 180]."""
    return degrees - 360 * F.rint(degrees / 360)


def _extract_centre_lines(
    density: DataFrame, min_ink: int, tile_cells: int
) -> DataFrame:
    """Return ``node, is_junction`` for each cell on a centre line."""
    tiled = density.select(*unpack_cell_key("node"), "count")
    for axis, tile_key in zip(CELL, _TILE_KEYS):
        min_tile, max_tile = (
            F.floor((F.col(axis) + sign * _TILE_MARGIN) / tile_cells)
            for sign in (-1, 1)
        )
        tiled = tiled.withColumn(tile_key, F.explode(F.sequence(min_tile, max_tile)))
    kernel = partial(_centre_lines_kernel, min_ink, tile_cells)
    lines = map_groups(
        tiled, _TILE_KEYS, [], kernel, "cell_x bigint, cell_y bigint, degree bigint"
    )
    return lines.select(
        cell_key(*map(F.col, CELL)).alias("node"),
        (F.col("degree") != 2).alias("is_junction"),
    )


def _centre_lines_kernel(
    min_ink: int, tile_cells: int, cells: Arrays, starts: np.ndarray
) -> Arrays:
    tile_results = []
    interior = slice(_TILE_MARGIN, _TILE_MARGIN + tile_cells)
    for indices in np.split(np.arange(len(starts)), np.flatnonzero(starts)[1:]):
        origin_x, origin_y = (
            cells[tile_key][indices[0]] * tile_cells - _TILE_MARGIN
            for tile_key in _TILE_KEYS
        )
        density = np.zeros((tile_cells + 2 * _TILE_MARGIN,) * 2, dtype=np.int64)
        density[
            cells["cell_x"][indices] - origin_x, cells["cell_y"][indices] - origin_y
        ] = cells["count"][indices]
        ridges = rasters.detect_ridges(
            density, min_ink, _BACKGROUND_RATIO, _BACKGROUND_RADIUS
        )
        lines = rasters.skeletonize(rasters.closed(ridges), _THINNING_PASSES)
        lines = rasters.skeletonize(rasters.prune_spurs(lines, _SPUR_CELLS), 1)
        xs, ys = (axis + _TILE_MARGIN for axis in np.nonzero(lines[interior, interior]))
        degree = rasters.neighbours(lines, xs, ys).sum(axis=0)
        tile_results.append(
            np.array([xs + origin_x, ys + origin_y, degree])[:, degree > 0]
        )
    return dict(zip([*CELL, "degree"], np.hstack(tile_results)))


def _compute_street_geometry(street_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each street's end junctions (null for a closed loop) and ``length_km``."""
    km = haversine_km("here", "there")
    junction_id = F.when(F.col("is_junction"), F.col("part"))
    return (
        _explode_neighbour_cells(street_cells)
        .join(
            cells.select(F.col("node").alias("nearby"), "is_junction", "part"), "nearby"
        )
        .withColumns(
            {
                "here": position(*_cell_centre_coordinates("node")),
                "there": position(*_cell_centre_coordinates("nearby")),
            }
        )
        .groupBy("street_id")
        .agg(
            F.min(junction_id).alias("from_junction"),
            F.max(junction_id).alias("to_junction"),
            # Edges within a street appear once in each direction, so halve their length.
            F.sum(F.when(F.col("is_junction"), km).otherwise(km / 2)).alias(
                "length_km"
            ),
        )
    )


def _aggregate_street_traffic(
    street_cells: DataFrame, trip_cells: DataFrame, activities: DataFrame
) -> DataFrame:
    """Compute the trip count, distinct user count and mean speed for each street.

    The join key is the patch rather than the cell. This keeps a trip's cells along a street in
    one task, where they are partially aggregated before the next shuffle.
    """
    patch_key = cell_key(
        *[F.floor(axis / _PATCH_CELLS) for axis in unpack_cell_key("node")]
    ).alias("patch")
    street_buffers = _explode_neighbour_cells(street_cells).selectExpr(
        "street_id", "n_cells", "nearby node"
    )
    patch_lookup = (
        street_buffers.groupBy("node")
        .agg(F.collect_set(F.struct("street_id", "n_cells")).alias("streets"))
        .groupBy(patch_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("node", "streets"))).alias(
                "streets"
            )
        )
    )
    candidates = apply_bloom_filter(trip_cells, street_buffers, ["node"]).select(
        "activity_id", "node", "kmh", patch_key
    )
    matched_trips = (
        join_lookup_uncached(
            candidates,
            patch_lookup,
            ["patch"],
            ["activity_id"],
            weight=F.size("streets"),
        )
        .select(
            "activity_id", "kmh", F.inline(F.try_element_at("streets", F.col("node")))
        )
        .groupBy("street_id", "n_cells", "activity_id")
        .agg(F.count("*").alias("n_passed"), F.avg("kmh").alias("kmh"))
        .where(2 * F.col("n_passed") >= F.col("n_cells"))
    )
    return (
        join_activities(matched_trips, activities, "user_id")
        .groupBy("street_id")
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("kmh").alias("mean_kmh"),
        )
    )


def _explode_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per ``nearby`` cell: itself and its eight neighbours."""
    x, y = unpack_cell_key("node")
    neighbourhood = [cell_key(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    return cells.withColumn("nearby", F.explode(F.array(*neighbourhood)))


def _cell_centre_coordinates(key: str) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cell's centre."""
    x, y = unpack_cell_key(key)
    return (y + 0.5) * STREET_CELL_DEGREES, (x + 0.5) * STREET_CELL_DEGREES
