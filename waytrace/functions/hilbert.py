"""Hilbert curve spatial indexing, in which nearby keys always map to nearby positions.

The curve covers a 360-degree square with cells of about two metres. Each quadrant contains the
curve in one of four orientations: reflected across either diagonal, both or neither.
"""

from __future__ import annotations

import math
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "hilbert_key"
BBOX_COLUMNS = ["west", "south", "east", "north"]

BITS = 24
CELLS_PER_DEGREE = 2**BITS / 360

# Number of bits per axis encoded by each table lookup.
_BITS_PER_STEP = 4
# Covering squares are this many quadtree levels finer than their bounding box.
_REFINEMENT_LEVELS = 3
# Quadrants as (x bit, y bit), in traversal order for the base orientation.
_QUADRANTS = [(0, 0), (0, 1), (1, 1), (1, 0)]


def with_hilbert_key(df: DataFrame) -> DataFrame:
    """Add ``hilbert_key``, clamping coordinates to [-180, 180]; null if a coordinate is null."""
    return _with_key(df, _cell_sql("longitude"), _cell_sql("latitude"))


def covering_squares(boxes_df: DataFrame) -> DataFrame:
    """Return ``first_key, last_key`` for up to 81 squares that cover each bounding box.

    The curve is contiguous within a square, so the square's keys differ only in their low bits.
    Boxes with null or inverted bounds produce no rows.
    """
    extent = "greatest(east - west, north - south)"
    squares_df = (
        boxes_df.where("west <= east AND south <= north")
        .selectExpr(*[f"{_cell_sql(bound)} AS {bound}" for bound in BBOX_COLUMNS])
        .selectExpr(
            "*",
            f"shiftleft(1L, greatest(length(bin({extent})) - {_REFINEMENT_LEVELS}, 0)) AS side",
        )
        .selectExpr("*", "explode(sequence(west & -side, east, side)) AS x")
        .selectExpr("*", "explode(sequence(south & -side, north, side)) AS y")
    )
    return _with_key(squares_df, "x", "y").selectExpr(
        f"{KEY} & -(side * side) AS first_key", f"{KEY} | (side * side - 1) AS last_key"
    )


def _with_key(df: DataFrame, x_sql: str, y_sql: str) -> DataFrame:
    side, lookup_table = 2**_BITS_PER_STEP, []
    for orientation, x, y in product(range(4), range(side), range(side)):
        key_bits, orientation = encode_cell(orientation, x, y, _BITS_PER_STEP)
        lookup_table.append(str(4 * key_bits + orientation))
    initial_columns = {"_x": x_sql, "_y": y_sql, KEY: "0L"}
    df = df.withColumns({name: F.expr(sql) for name, sql in initial_columns.items()})
    # The key's two low bits carry the current orientation until the final shift drops them.
    for shift in range(BITS - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        x, y = (f"(shiftright({name}, {shift}) & {side - 1})" for name in ("_x", "_y"))
        index = f"int((({KEY} & 3) * {side} + {x}) * {side} + {y})"
        entry = f"get(array({', '.join(lookup_table)}), {index})"
        df = df.withColumn(KEY, F.expr(f"({KEY} & -4) * {side**2} + {entry}"))
    return df.withColumn(KEY, F.shiftright(KEY, 2)).drop("_x", "_y")


def key_ranges(
    west: float, south: float, east: float, north: float, max_ranges: int = 16
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` inclusive key ranges that cover a bounding box."""
    if west > east or south > north:
        return []
    west, south, east, north = map(cell, (west, south, east, north))

    def axis_ranges(shift: int) -> list[range]:
        return [
            range(a >> shift, (b >> shift) + 1)
            for a, b in ((west, east), (south, north))
        ]

    shift = next(
        n for n in range(BITS) if math.prod(map(len, axis_ranges(n))) <= 64 * max_ranges
    )
    keys = sorted(
        encode_cell(0, x, y, BITS - shift)[0] for x, y in product(*axis_ranges(shift))
    )
    gaps = sorted((upper - lower, lower, upper) for lower, upper in pairwise(keys))[
        ::-1
    ]
    widest_gaps = [bounds for width, *bounds in gaps[: max_ranges - 1] if width > 1]
    bounds = [keys[0], *sorted(sum(widest_gaps, [])), keys[-1]]
    return [
        (a << 2 * shift, (b + 1 << 2 * shift) - 1)
        for a, b in zip(bounds[::2], bounds[1::2])
    ]


def cell(degrees: float) -> int:
    """Return the cell index of a latitude or longitude, clamped to the grid."""
    return min(
        math.floor((min(max(degrees, -180), 180) + 180) * CELLS_PER_DEGREE), 2**BITS - 1
    )


def encode_cell(orientation: int, x: int, y: int, n_bits: int) -> tuple[int, int]:
    """Return the Hilbert key of cell ``x, y`` within a square and the orientation in that cell."""
    key = 0
    for bit in reversed(range(n_bits)):
        flipped, swapped = divmod(orientation, 2)
        x_bit = (x >> bit & 1) ^ flipped
        y_bit = (y >> bit & 1) ^ flipped
        quadrant = _QUADRANTS.index((y_bit, x_bit) if swapped else (x_bit, y_bit))
        key = 4 * key + quadrant
        orientation ^= (1, 0, 0, 3)[quadrant]
    return key, orientation


def _cell_sql(col_name: str) -> str:
    index_sql = f"floor(({col_name} + 180) * {CELLS_PER_DEGREE!r}D)"
    max_index = 2**BITS - 1
    return f"if({col_name} < -180, 0, if({col_name} >= 180 OR {index_sql} > {max_index}, {max_index}, {index_sql}))"
