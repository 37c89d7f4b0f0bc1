"""Which points lie in which polygons, and the passages of tracks through them.

Each zone is covered by square cells of a size that suits it. Points find their cells by an
equi-join. In an *inner* cell that settles it. A *border* cell carries the few edges that a ray from
it to the east can meet, and a point is inside if its ray crosses an odd number of them. All of it
stays in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.operators.tracks import ORDER_BY_TIME, build_usable_tracks
from waytrace.primitives.groups import join_lookup
from waytrace.primitives.sequences import BLOCK_COLUMN, Sequences, running_count, up_to
from waytrace.sources.scratch import checkpoint

_CELL_KEY = ["cell_side", "cell_x", "cell_y"]

# A zone is at most this many cells across, or twice the root of its number of corners if more.
_CELLS_ACROSS = 32
_MIN_EXTENT = 1e-6
# An edge this near to a cell, in sides of the cell, counts as touching it despite any rounding.
_MARGIN = 1e-4


def find_zone_visits(points: DataFrame, zones: DataFrame) -> DataFrame:
    """``place_id, first_point_id, activity_id, entered_at, left_at, n_points`` of every visit.

    A visit is a longest run of an activity's usable points, in time order, inside one zone. Gaps in
    the recording do not end it, and zones that overlap count independently.
    """
    numbered = build_usable_tracks(points, ORDER_BY_TIME).in_bounded_tasks(
        points.count()
    )
    numbered = numbered.scan(position=running_count())
    # Runs are found in the task that has the track. Two polygons of a zone may both hold a point,
    # which changes neither its dense rank nor the ends of its run.
    passage = [*numbered.piece, "place_id"]
    n_inside = F.dense_rank().over(Window.partitionBy(passage).orderBy("position"))
    visits = (
        _join_containing_polygons(numbered.frame, zones)
        .select(
            *passage,
            "position",
            *ORDER_BY_TIME,
            (F.col("position") - n_inside).alias("run"),
        )
        .groupBy(*passage, "run")
        .agg(
            F.min_by("id", "position").alias("first_point_id"),
            F.min("date_time").alias("entered_at"),
            F.max("date_time").alias("left_at"),
            F.max("position").alias("last"),
            (F.max("position") - F.min("position") + 1).alias("n_points"),
        )
    )
    return (_merge_runs_across_blocks(visits) if numbered.is_cut else visits).select(
        "place_id", "first_point_id", "activity_id", "entered_at", "left_at", "n_points"
    )


def _merge_runs_across_blocks(runs: DataFrame) -> DataFrame:
    """Join the runs that go on from one block of a long track into the next."""
    return (
        Sequences.of(
            checkpoint(runs.drop(BLOCK_COLUMN)), ["activity_id", "place_id"], ["last"]
        )
        .scan(n_inside=up_to("sum", "n_points"))
        .rows()
        .groupBy("activity_id", "place_id", F.col("last") - F.col("n_inside"))
        .agg(
            F.min_by("first_point_id", "last").alias("first_point_id"),
            F.min("entered_at").alias("entered_at"),
            F.max("left_at").alias("left_at"),
            F.sum("n_points").alias("n_points"),
        )
    )


def locate(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Each point on the globe once for every zone that holds it, with that zone's ``place_id``.

    ``zones`` has ``place_id`` and ``rings``, each a list of corners in either direction, closed or
    not. Inside is what an odd number of rings enclose. A zone may reach over the date line, with
    longitudes beyond 180. Rows that share an id form one zone. Corners without finite coordinates
    are skipped, and a ring of fewer than three encloses nothing.
    """
    return _join_containing_polygons(points, zones).distinct()


def _join_containing_polygons(points: DataFrame, zones: DataFrame) -> DataFrame:
    """``locate`` with a row for every polygon of a zone that holds the point."""
    cells = checkpoint(build_cell_cover(zones))
    # Sides are powers of four, so there are few.
    sides = [row.cell_side for row in cells.select("cell_side").distinct().collect()]
    x, y = F.col("longitude"), F.col("latitude")
    probes = points.withColumn(
        "cell_side", F.explode(F.lit(sides).cast("array<double>"))
    )
    probes = probes.withColumns({"cell_x": _cell_index(x), "cell_y": _cell_index(y)})
    weight = F.coalesce(F.array_size("edges"), F.lit(1))
    return (
        join_lookup(probes, cells, _CELL_KEY, ["id"], weight=weight)
        .where(F.isnull("edges") | _contains_point(F.col("edges"), x, y))
        .select(*points.columns, "place_id")
    )


def bounding_boxes(zones: DataFrame) -> DataFrame:
    """``place_id, west, south, east, north`` of each polygon, twice if it crosses the date line."""
    return (
        _polygon_edges(zones)
        .groupBy("place_id", "polygon", "shift")
        .agg(
            F.min("x0").alias("west"),
            F.min("y0").alias("south"),
            F.max("x0").alias("east"),
            F.max("y0").alias("north"),
        )
        .drop("polygon", "shift")
    )


def build_cell_cover(zones: DataFrame) -> DataFrame:
    """``place_id, cell_side, cell_x, cell_y, edges`` of all cells; inner ones have null edges."""
    side, column, row = map(F.col, _CELL_KEY)
    x0, y0, x1, y1 = map(F.col, ["x0", "y0", "x1", "y1"])
    south, north = F.least(y0, y1), F.greatest(y0, y1)

    def x_at(y: Column, if_level: Column) -> Column:
        return F.coalesce(x0 + (x1 - x0) * F.try_divide(y - y0, y1 - y0), if_level)

    ends = x_at(F.greatest(south, row * side), x0), x_at(
        F.least(north, (row + 1) * side), x1
    )
    stretch = F.struct(
        F.floor(F.least(*ends) / side - _MARGIN).alias("first"),
        F.floor(F.greatest(*ends) / side + _MARGIN).alias("last"),
        F.struct(x0, y0, x1, y1).alias("edge"),
    )
    columns = F.sequence(F.array_min("stretches.first"), F.array_max("stretches.last"))
    is_border = F.exists("eastward", lambda stretch: stretch["first"] <= column)
    edges = F.col("eastward.edge")
    return (
        _polygon_edges(zones)
        .withColumn(
            "cell_y", F.explode(F.sequence(_cell_index(south), _cell_index(north)))
        )
        .groupBy("place_id", "polygon", "shift", "cell_side", "cell_y")
        .agg(F.collect_list(stretch).alias("stretches"))
        .withColumn("cell_x", F.explode(columns))
        .withColumn(
            "eastward", F.filter("stretches", lambda stretch: stretch["last"] >= column)
        )
        .where(
            is_border
            | _contains_point(edges, (column + 0.5) * side, (row + 0.5) * side)
        )
        .select("place_id", *_CELL_KEY, F.when(is_border, edges).alias("edges"))
    )


def _polygon_edges(zones: DataFrame) -> DataFrame:
    """The edges of each ``polygon``, for every ``shift`` by a full circle onto the globe."""

    def is_finite(corner: Column) -> Column:
        return F.abs(corner["longitude"]) + F.abs(corner["latitude"]) < float("inf")

    def edge(corner: Column, index: Column) -> Column:
        following = F.col("ring")[(index + 1) % F.size("ring")]
        return F.struct(
            (corner["longitude"] + F.col("shift")).alias("x0"),
            corner["latitude"].alias("y0"),
            (following["longitude"] + F.col("shift")).alias("x1"),
            following["latitude"].alias("y1"),
        )

    def meets_globe(shift: Column) -> Column:
        return (F.array_min(xs) + shift <= 180) & (F.array_max(xs) + shift >= -180)

    xs, ys = (F.flatten("rings")[name] for name in ("longitude", "latitude"))
    extent = F.greatest(
        *[F.array_max(v) - F.array_min(v) for v in (xs, ys)], F.lit(_MIN_EXTENT)
    )
    across = F.greatest(2 * F.sqrt(F.array_size(xs)), F.lit(_CELLS_ACROSS))
    rings = F.transform("rings", lambda ring: F.filter(ring, is_finite)).alias("rings")
    polygons = zones.select(
        "place_id", rings, F.monotonically_increasing_id().alias("polygon")
    )
    return (
        checkpoint(polygons.where(F.isnotnull("place_id")))
        .withColumn("cell_side", F.pow(4.0, F.ceil(F.log(4.0, extent / across))))
        .withColumn("shift", F.explode(F.filter(F.lit([-360, 0, 360]), meets_globe)))
        .withColumn("ring", F.explode("rings"))
        .select(
            "place_id",
            "polygon",
            "shift",
            "cell_side",
            F.inline(F.transform("ring", edge)),
        )
    )


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees / F.col("cell_side"))


def _contains_point(edges: Column, x: Column, y: Column) -> Column:
    def is_crossed(edge: Column) -> Column:
        x0, y0, x1, y1 = (edge[name] for name in ("x0", "y0", "x1", "y1"))
        return ((y0 > y) != (y1 > y)) & (
            x - x0 < (x1 - x0) * F.try_divide(y - y0, y1 - y0)
        )

    return F.array_size(F.filter(edges, is_crossed)) % 2 == 1
