"""Column expressions for great-circle distances and spatial grid indexing."""

from __future__ import annotations

import math
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

# Cell sizes of the two analysis grids, in degrees: about 1 km and 100 m.
CELL_DEGREES = 0.01
FINE_CELL_DEGREES = 0.001

CELL = ["cell_x", "cell_y"]

Number = TypeVar("Number", Column, int)


def haversine_km(start: str, end: str | None = None) -> Column:
    """Return the great-circle distance between the struct columns ``start`` and ``end``.

    ``end`` defaults to the row's own coordinates. The result is null if any coordinate is null.
    Rounding can push the haversine just outside [0, 1]. This is handled with ``abs`` and ``nanvl``
    because clamping with ``least`` and ``greatest`` would not propagate nulls.
    """
    (lat1, lon1), (lat2, lon2) = _coordinate_names(start), _coordinate_names(end)
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term}"
    return F.expr(
        f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt(abs({haversine}))), pi() / 2)"
    )


def km_from_position(start: Column) -> Column:
    """Compute ``haversine_km`` from an unnamed struct expression, such as an array element."""
    lat1, lon1, (lat2, lon2) = start["latitude"], start["longitude"], coordinates()
    lat_term, lon_term = (
        F.pow(F.sin(F.radians(delta) / 2), 2) for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.pi() / 2)


def coordinates(point: str | None = None) -> tuple[Column, Column]:
    """Return the latitude and longitude of the struct column ``point``, or of the row itself."""
    latitude, longitude = _coordinate_names(point)
    return F.col(latitude), F.col(longitude)


def position(latitude: Column, longitude: Column) -> Column:
    """Build a coordinate struct for use with ``haversine_km`` and ``grid_cell``."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def has_valid_coordinates(max_latitude: float = 90.0) -> Column:
    """Check whether the row's latitude and longitude are within range."""
    return F.expr(
        f"latitude BETWEEN -{max_latitude}D AND {max_latitude}D AND longitude BETWEEN -180 AND 180"
    )


def grid_cell(
    cell_degrees: float = CELL_DEGREES, point: str | None = None, prefix: str = "cell"
) -> tuple[Column, Column]:
    """Return a position's grid cell indices as the columns ``<prefix>_x`` and ``<prefix>_y``."""
    latitude, longitude = _coordinate_names(point)
    return (
        F.expr(f"floor({longitude} / {float(cell_degrees)}D) AS {prefix}_x"),
        F.expr(f"floor({latitude} / {float(cell_degrees)}D) AS {prefix}_y"),
    )


def cell_key(x: Number, y: Number) -> Number:
    """Pack cell indices into a single bigint key that sorts by x, then y."""
    return x * 2**32 + y + 2**31


def unpack_cell_key(key: str, prefix: str = "cell") -> tuple[Column, Column]:
    """Unpack a ``cell_key`` value into the columns ``<prefix>_x`` and ``<prefix>_y``."""
    return (
        F.expr(f"shiftright({key}, 32) AS {prefix}_x"),
        F.expr(f"({key} & {2**32 - 1}) - {2**31} AS {prefix}_y"),
    )


def web_tile(zoom: int) -> tuple[Column, Column]:
    """Return the row's Web Mercator tile indices as the columns ``tile_x`` and ``tile_y``."""
    latitude, longitude = coordinates()
    tiles_per_axis = 2**zoom
    x = tiles_per_axis * (longitude + 180) / 360
    y = tiles_per_axis * (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2
    max_index = F.lit(tiles_per_axis - 1)
    return F.least(F.floor(x), max_index).alias("tile_x"), F.least(
        F.floor(y), max_index
    ).alias("tile_y")


def _coordinate_names(point: str | None) -> tuple[str, str]:
    prefix = f"{point}." if point else ""
    return f"{prefix}latitude", f"{prefix}longitude"
