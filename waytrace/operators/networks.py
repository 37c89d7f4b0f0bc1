"""Graph analysis over grid cells: connected regions, centrality and travel times."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.geo import (
    CELL,
    CELL_DEGREES,
    FINE_CELL_DEGREES,
    cell_key,
    unpack_cell_key,
    grid_cell,
)
from waytrace.functions.times import seconds_between
from waytrace.operators.questions import LANDMARK_LATITUDE, LANDMARK_LONGITUDE
from waytrace.operators.tracks import (
    ORDER_BY_ID,
    ORDER_BY_TIME,
    trip_ends,
    build_usable_tracks,
)
from waytrace.primitives import graphs
from waytrace.primitives.groups import compute_median_bounds, with_group_aggregates
from waytrace.primitives.sequences import before
from waytrace.sources.scratch import checkpoint

# Offsets to the cell itself and half of its neighbours; symmetry covers the other half.
_FORWARD_NEIGHBOURS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]

# Cells connect only to their eight neighbours, so a district has at most 8 * 16**2 edges, and a
# large city spans a dozen districts or more.
_DISTRICT_CELLS = 16


def link_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Build edges between cells in ``node`` that share a side or corner, including self-loops."""
    x, y = unpack_cell_key("node")
    neighbours = F.array(*[cell_key(x + dx, y + dy) for dx, dy in _FORWARD_NEIGHBOURS])
    edges = cells.select(
        F.col("node").alias("source"), F.explode(neighbours).alias("target")
    )
    return edges.join(
        cells.select(F.col("node").alias("target")), "target", "left_semi"
    )


def find_hotspot_regions(
    points: DataFrame, min_endpoints: int = 3, cell_degrees: float = FINE_CELL_DEGREES
) -> DataFrame:
    """Return cells with at least ``min_endpoints`` trip endpoints and their connected regions."""
    dense_cells = checkpoint(
        trip_ends(points)
        .groupBy(cell_key(*grid_cell(cell_degrees)).alias("node"))
        .agg(F.count("*").alias("n_ends"))
        .where(F.col("n_ends") >= min_endpoints)
    )
    regions = with_group_aggregates(
        dense_cells.join(
            graphs.connected_components(link_adjacent_cells(dense_cells)), "node"
        ),
        keys=["component"],
        spread_by=["node"],
        first_cell=(F.min, "node"),
        region_cells=(F.sum, F.lit(1)),
        region_ends=(F.sum, "n_ends"),
    )
    first_cell = unpack_cell_key("first_cell", "region")
    return regions.select(
        *unpack_cell_key("node"), "n_ends", *first_cell, "region_cells", "region_ends"
    )


def rank_locations(
    points: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    cell_degrees: float = CELL_DEGREES,
) -> DataFrame:
    """Compute the PageRank ``score`` of each visited cell, weighting edges by transition count."""
    source = F.coalesce("came_from", "target").alias("source")
    edges = (
        build_usable_tracks(points, ORDER_BY_ID)
        .with_columns(target=cell_key(*grid_cell(cell_degrees)))
        .scan(came_from=before("adjacent", "target"))
        .rows()
        .groupBy(source, "target")
        .agg(F.count_if(F.col("came_from") != F.col("target")).alias("weight"))
    )
    return graphs.page_rank(edges, iterations, damping).select(
        *unpack_cell_key("node"), "score"
    )


def travel_time_map(
    points: DataFrame,
    latitude: float = LANDMARK_LATITUDE,
    longitude: float = LANDMARK_LONGITUDE,
    cell_degrees: float = CELL_DEGREES,
    district_cells: int = _DISTRICT_CELLS,
) -> DataFrame:
    """Compute the minimum ``travel_seconds`` from a position's cell to each reachable cell.

    Edges are observed transitions between adjacent cells. An edge's cost is the lower median of
    the times between entering its source cell and entering its target cell.
    """
    x, y = (math.floor(degrees / cell_degrees) for degrees in (longitude, latitude))

    def get_district_key(node: str) -> Column:
        offsets = (axis - origin for axis, origin in zip(unpack_cell_key(node), (x, y)))
        return cell_key(*[F.floor(offset / district_cells + 0.5) for offset in offsets])

    medians = compute_median_bounds(
        _moves(points, cell_degrees), ["source", "target"], "seconds"
    )
    edges = medians.withColumnRenamed("lower", "cost")
    travel_times = graphs.shortest_paths(edges, cell_key(x, y), get_district_key)
    return travel_times.select(
        *unpack_cell_key("node"), F.col("distance").alias("travel_seconds")
    )


def _moves(points: DataFrame, cell_degrees: float) -> DataFrame:
    """Return ``source, target, seconds`` for each track transition into an adjacent cell."""
    x, y = (F.col(axis) for axis in CELL)
    from_x, from_y = (F.col(f"previous.{axis}") for axis in CELL)
    cell_distance = F.greatest(F.abs(x - from_x), F.abs(y - from_y))
    return (
        build_usable_tracks(points, ORDER_BY_TIME)
        .with_columns(**dict(zip(CELL, grid_cell(cell_degrees))))
        .with_previous(*CELL)
        .where(F.isnull("previous") | (cell_distance > 0))
        .with_previous(*CELL, "date_time")
        .rows()
        .where(cell_distance == 1)
        .select(
            cell_key(from_x, from_y).alias("source"),
            cell_key(x, y).alias("target"),
            seconds_between("previous.date_time", "date_time").alias("seconds"),
        )
    )
