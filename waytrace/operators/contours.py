"""Generate contour lines from recorded track altitudes.

Each cell's height is the median altitude of its neighbourhood. Marching squares produces directed
segments with higher ground on the left, so one segment's ``head`` is the next one's ``tail``.
Segments are stitched within tiles, then open lines are merged recursively in larger tiles. This
orders even continent-scale lines without any task processing more than one tile's worth of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.conventions import has_altitude, is_valid_point
from waytrace.functions.geo import (
    CELL,
    cell_key,
    unpack_cell_key,
    grid_cell,
    haversine_km,
    position,
)
from waytrace.primitives.batches import Arrays, map_groups, build_output_schema
from waytrace.primitives.groups import join_lookup
from waytrace.sources.scratch import checkpoint

# Altitudes at or above this value come from aircraft or measurement errors.
MAX_GROUND_ALTITUDE = 10_000

LINE_KEY = ["level", "first_x", "first_y"]

# The corners of a square, anticlockwise. Side n runs from corner n to the next.
_CORNERS = [(0, 0), (1, 0), (1, 1), (0, 1)]
_PIECE_COLUMNS = ["level", *CELL, "tail", "head", "n_segments"]


@dataclass(frozen=True)
class Contours:
    """Contour lines, keyed by ``level`` and their minimum crossing, ``first_x, first_y``.

    ``lines`` adds ``closed, n_segments, length_km``. ``vertices`` adds ``vertex_no, latitude,
    longitude``, numbered from 1 with higher ground on the left. A closed line starts and ends at
    its minimum crossing.
    """

    lines: DataFrame
    vertices: DataFrame


def estimate_ground_heights(points: DataFrame, cell_degrees: float) -> DataFrame:
    """Return ``cell_x, cell_y, height``, the lower median altitude of each 3x3 neighbourhood."""
    is_on_ground = (
        is_valid_point() & has_altitude() & (F.col("altitude") < MAX_GROUND_ALTITUDE)
    )
    counts = (
        points.where(is_on_ground).groupBy(*grid_cell(cell_degrees), "altitude").count()
    )
    for name in CELL:
        counts = counts.withColumn(
            name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1))
        )
    # Window partitions are bounded because each cell has one row per distinct altitude.
    cell_window = Window.partitionBy(CELL)
    is_upper_half = 2 * F.sum("n").over(cell_window.orderBy("altitude")) >= F.sum(
        "n"
    ).over(cell_window)
    return (
        counts.groupBy(*CELL, "altitude")
        .agg(F.sum("count").alias("n"))
        .withColumn("upper_half", F.when(is_upper_half, F.col("altitude")))
        .groupBy(CELL)
        .agg(F.min("upper_half").alias("height"))
    )


def trace_contours(
    heights: DataFrame, cell_degrees: float, interval: int = 20, tile_cells: int = 64
) -> Contours:
    """Trace complete contours through integer heights at each multiple of ``interval`` plus 0.5.

    A crossing lies between two cell centres and is keyed by the sums of their x and y indices.
    Saddles are resolved by separating the higher corners. ``tile_cells`` sets the initial tile
    width and its growth factor, and does not affect the result.
    """
    if interval < 1 or tile_cells < 2:
        raise ValueError(
            "the interval must be at least 1, and a tile at least 2 cells wide"
        )
    segments = checkpoint(_build_segments(heights, cell_degrees, interval))
    line_offsets = _stitch_pieces(
        segments.withColumn("n_segments", F.lit(1)), cell_degrees, tile_cells
    )
    stitched = checkpoint(segments.join(line_offsets, ["level", "tail"]))
    endpoints = F.min_by("tail", "offset"), F.max_by("head", "offset")
    lines = stitched.groupBy("level", "line").agg(
        F.min(F.least("tail", "head")).alias("first"),
        (endpoints[0] == endpoints[1]).alias("closed"),
        F.count("*").alias("n_segments"),
        F.sum(haversine_km("start", "end")).alias("length_km"),
        F.when(endpoints[0] == endpoints[1], F.min_by("offset", "tail"))
        .otherwise(0)
        .alias("origin"),
    )
    lines = checkpoint(lines.select("*", *unpack_cell_key("first", "first")))

    segment_no = F.pmod(F.col("offset") - F.col("origin"), "n_segments") + 1
    start, end = (
        F.struct(
            (segment_no + n).alias("vertex_no"), f"{name}.latitude", f"{name}.longitude"
        )
        for n, name in enumerate(("start", "end"))
    )
    segment_vertices = F.when(
        segment_no == F.col("n_segments"), F.array(start, end)
    ).otherwise(F.array(start))
    vertices = join_lookup(stitched, lines, ["level", "line"], ["tail"]).select(
        *LINE_KEY, F.inline(segment_vertices)
    )
    return Contours(
        lines.select(*LINE_KEY, "closed", "n_segments", "length_km"), vertices
    )


def _build_segments(
    heights: DataFrame, cell_degrees: float, interval: int
) -> DataFrame:
    """Run marching squares and return ``level, cell_x, cell_y, tail, head, start, end``.

    Each square is keyed by its lower-left cell.
    """
    x, y = map(F.col, CELL)
    dx, dy = (F.lit(list(offsets)) for offsets in zip(*_CORNERS))
    corner_heights = [
        F.max(F.when(F.col("corner") == n, F.col("height"))) for n in range(4)
    ]
    squares = (
        heights.withColumn("corner", F.explode(F.lit(list(range(4)))))
        .withColumns(
            {"cell_x": x - dx[F.col("corner")], "cell_y": y - dy[F.col("corner")]}
        )
        .groupBy(CELL)
        .agg(F.array(corner_heights).alias("heights"), F.count("*").alias("n_corners"))
        .where(F.col("n_corners") == 4)
    )

    def is_above(corner: Column) -> Column:
        return F.col("heights")[corner % 4] > F.col("level")

    def compute_crossing(side_col: str) -> tuple[Column, Column]:
        """Return the key and position of the point where the contour crosses a side."""
        a, b = F.col(side_col), (F.col(side_col) + 1) % 4
        height_a = F.col("heights")[a]
        height_b = F.col("heights")[b]
        fraction = (F.col("level") - height_a) / (height_b - height_a)
        longitude, latitude = (
            (cell + 0.5 + offsets[a] + fraction * (offsets[b] - offsets[a]))
            * cell_degrees
            for cell, offsets in ((x, dx), (y, dy))
        )
        return cell_key(2 * x + dx[a] + dx[b], 2 * y + dy[a] + dy[b]), position(
            latitude, longitude
        )

    min_level_idx = F.ceil((F.array_min("heights") - 0.5) / interval)
    max_level_idx = F.floor((F.array_max("heights") - 0.5) / interval)
    # A segment enters where a run of corners above the level ends, and exits where it began.
    entry_side = F.col("enters")
    n_above = (
        F.when(~is_above(entry_side + 3), 1)
        .when(~is_above(entry_side + 2), 2)
        .otherwise(3)
    )
    (tail, start), (head, end) = compute_crossing("enters"), compute_crossing("leaves")
    return (
        squares.where(min_level_idx <= max_level_idx)
        .withColumn("level", F.explode(F.sequence(min_level_idx, max_level_idx)))
        .withColumn("level", F.col("level") * interval + 0.5)
        .withColumn("enters", F.explode(F.lit(list(range(4)))))
        .where(is_above(entry_side) & ~is_above(entry_side + 1))
        .withColumn("leaves", (entry_side + 4 - n_above) % 4)
        .withColumns({"tail": tail, "head": head, "start": start, "end": end})
        .select("level", *CELL, "tail", "head", "start", "end")
    )


def _stitch_pieces(
    pieces: DataFrame, cell_degrees: float, growth_factor: int, tile_size: int = 1
) -> DataFrame:
    """Recursively stitch pieces into lines and return ``level, tail, line, offset`` per piece.

    ``offset`` is the number of segments that precede the piece in its line.
    """
    tile_size *= growth_factor
    # Put the tile origin outside the coordinate range so a single tile eventually covers all cells.
    origin_offset = math.ceil(180 / cell_degrees) + 3
    tile_cols = {
        f"tile_{axis}": F.floor((F.col(f"cell_{axis}") + origin_offset) / tile_size)
        for axis in "xy"
    }
    pieces = pieces.select(_PIECE_COLUMNS).withColumns(tile_cols)
    schema = build_output_schema(
        pieces, _PIECE_COLUMNS[:-1], "n_segments bigint, line bigint, offset bigint"
    )
    merged = checkpoint(
        map_groups(pieces, ["level", *tile_cols], ["tail"], _merge_pieces, schema)
    )

    def is_on_boundary(endpoint_col: str) -> Column:
        x, y = (
            (coord_sum + 2 * origin_offset) % (2 * tile_size) == 0
            for coord_sum in unpack_cell_key(endpoint_col)
        )
        return x | y

    line_offsets = merged.select("level", "tail", "line", "offset")
    open_lines = merged.where("offset = 0 AND head <> tail").where(
        is_on_boundary("tail") | is_on_boundary("head")
    )
    if open_lines.isEmpty():
        return line_offsets
    parent_offsets = _stitch_pieces(
        open_lines, cell_degrees, growth_factor, tile_size
    ).toDF("level", "line", "whole", "before")
    return join_lookup(
        line_offsets, parent_offsets, ["level", "line"], ["tail"], "left"
    ).select(
        "level",
        "tail",
        F.coalesce("whole", "line").alias("line"),
        (F.col("offset") + F.zeroifnull("before")).alias("offset"),
    )


def _merge_pieces(pieces: Arrays, starts: np.ndarray) -> Arrays:
    """Label each piece with its offset and its line's first tail (``line``), head and size."""
    indices = np.arange(len(starts))
    sizes = pieces["n_segments"].astype(np.int64)
    endpoint_ids = np.unique(
        np.concatenate([pieces["tail"], pieces["head"]]), return_inverse=True
    )[1]
    tails, heads = np.cumsum(starts) * len(endpoint_ids) + endpoint_ids.reshape(2, -1)
    successors = np.minimum(np.searchsorted(tails, heads), indices[-1])
    has_successor, predecessors = tails[successors] == heads, indices.copy()
    predecessors[successors[has_successor]] = indices[has_successor]

    def scan_predecessors(
        values: np.ndarray, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final ancestors and the values combined along each path by pointer jumping."""
        ancestors = predecessors
        for _ in range(len(indices).bit_length()):
            values = combine(values, values[ancestors])
            ancestors = ancestors[ancestors]
        return ancestors, values

    ancestors, min_indices = scan_predecessors(indices, np.minimum)
    predecessors = np.where(
        (predecessors[ancestors] != ancestors) & (min_indices == indices),
        indices,
        predecessors,
    )
    first, offsets = scan_predecessors(
        np.where(predecessors == indices, 0, sizes[predecessors]), np.add
    )
    line_sizes = np.bincount(first, sizes).astype(np.int64)[first]
    last = indices.copy()
    is_last = offsets + sizes == line_sizes
    last[first[is_last]] = indices[is_last]
    line_cols = {
        "line": pieces["tail"][first],
        "head": pieces["head"][last[first]],
        "n_segments": line_sizes,
    }
    return {**pieces, **line_cols, "offset": offsets}
