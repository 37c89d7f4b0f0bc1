"""A copy of the trackpoints clustered along a Hilbert curve, for spatial queries.

In load order every row group spans a whole city, so a query scans them all. In Hilbert order each
row group covers a small area, so Parquet can use its min/max keys to skip it for boxes elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.functions.hilbert import (
    KEY,
    covering_squares,
    key_ranges,
    with_hilbert_key,
)
from waytrace.primitives.sequences import Sequences, before, overall
from waytrace.schema import BIGINT, TRACKPOINTS
from waytrace.sources.files import escape_glob
from waytrace.sources.scratch import checkpoint

CLUSTERED_POINTS = TRACKPOINTS.extended("clustered_points", **{KEY: BIGINT})

ROW_GROUP_ROWS = 100_000
# Every scanned row is tested against all ranges, so more ranges are not always faster.
MAX_RANGES = 64

# Bounding box padding in degrees, larger than any rounding error at the edges.
_MARGIN_DEGREES = 1e-9


def write_clustered(
    points: DataFrame, target: str, row_group_rows: int = ROW_GROUP_ROWS
) -> None:
    """Write all points to the new folder ``<target>/clustered_points``.

    The sort key includes ``id`` so that the points of a hotspot are spread over several files.
    """
    keyed_points = CLUSTERED_POINTS.conform(with_hilbert_key(points))
    writer = keyed_points.orderBy(KEY, "id").write.option(
        "parquet.block.row.count.limit", row_group_rows
    )
    writer.parquet(f"{target}/{CLUSTERED_POINTS.name}")


def read_clustered(spark: SparkSession, target: str) -> DataFrame:
    path = escape_glob(f"{target}/{CLUSTERED_POINTS.name}")
    return spark.read.schema(CLUSTERED_POINTS.schema).parquet(path)


def prefilter_by_box(
    clustered_points: DataFrame, latitude: float, longitude: float, half_width: float
) -> DataFrame:
    """Return a superset of the points in a bounding box, pruning row groups by Hilbert key."""
    extent = half_width + _MARGIN_DEGREES
    ranges = key_ranges(
        longitude - extent, latitude - extent, longitude + extent, latitude + extent
    )
    return clustered_points.where(_build_range_predicate(ranges))


def prefilter_by_boxes(
    clustered_points: DataFrame, boxes: DataFrame, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Like ``prefilter_by_box``, for any number of boxes given as ``west, south, east, north``."""
    return clustered_points.where(
        _build_range_predicate(compute_covering_key_ranges(boxes, max_ranges))
    )


def compute_covering_key_ranges(
    boxes: DataFrame, max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` sorted Hilbert key ranges that cover all the boxes.

    Spark sorts the covering squares by key and finds the gaps between them. Only the widest gaps
    are collected. Ranges are merged across the others, which minimizes the extra keys included.
    """
    if max_ranges < 1:
        raise ValueError("boxes need at least one range of keys")
    signs = {"west": -1, "south": -1, "east": 1, "north": 1}
    padded_boxes = boxes.withColumns(
        {edge: F.col(edge) + sign * _MARGIN_DEGREES for edge, sign in signs.items()}
    )
    squares = (
        covering_squares(padded_boxes)
        .groupBy("first_key")
        .agg(F.max("last_key").alias("last_key"))
    )
    gap = F.col("first_key") - F.col("covered") - 1
    range_starts = (
        Sequences.of(
            checkpoint(squares.withColumn("curve", F.lit(0))), ["curve"], ["first_key"]
        )
        .scan(covered=before("max", "last_key"), end=overall("max", "last_key"))
        .rows()
        .where(gap.isNull() | (gap > 0))
        .orderBy(gap.desc_nulls_first(), "first_key")
        .limit(max_ranges)
        .select("first_key", "covered", "end")
    )
    start_rows = sorted(range_starts.collect())
    end_keys = [row.covered for row in start_rows[1:]] + [
        row.end for row in start_rows[-1:]
    ]
    return [(row.first_key, end_key) for row, end_key in zip(start_rows, end_keys)]


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> Column:
    """OR the range checks as a balanced tree, as Spark and Parquet traverse filters recursively."""
    if len(ranges) < 2:
        return F.col(KEY).between(*ranges[0]) if ranges else F.lit(False)
    return _build_range_predicate(ranges[: len(ranges) // 2]) | _build_range_predicate(
        ranges[len(ranges) // 2 :]
    )
