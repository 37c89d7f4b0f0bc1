"""Approximate aggregations using mergeable, fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, is_valid_point, mode
from waytrace.functions.geo import (
    CELL,
    CELL_DEGREES,
    FINE_CELL_DEGREES,
    cell_key,
    unpack_cell_key,
    grid_cell,
    has_valid_coordinates,
)
from waytrace.operators.tracks import (
    join_points_to_activities,
    compute_timed_steps,
    with_user_id,
)

SPEED_PERCENTILES = (50, 90, 99)

# A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 256


def estimate_cell_visitors(
    activities: DataFrame,
    points: DataFrame,
    cell_degrees: float = CELL_DEGREES,
    lg_k: int = 13,
) -> DataFrame:
    """Count points and approximate distinct users per cell and year.

    HyperLogLog sketches of ``2**lg_k`` registers have a standard error of about
    ``2**(-lg_k / 2)``. Rows with a null year roll up all years by merging the yearly sketches.
    """
    visits = (
        points.where(is_valid_point())
        .groupBy(
            "activity_id", *grid_cell(cell_degrees), F.year("date_time").alias("year")
        )
        .count()
    )
    yearly_sketches = (
        with_user_id(visits, activities)
        .groupBy(*CELL, "year")
        .agg(
            F.sum("count").alias("n_points"),
            # Hash the id first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("user_id"), lg_k).alias("users"),
        )
    )
    return (
        yearly_sketches.withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy(*CELL, "year")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_speed_quantiles(
    activities: DataFrame, points: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate step speed percentiles per mode, with a rank error of at most ``1 / accuracy``."""
    labelled_activities = activities.where(F.isnotnull(MODE))
    quantiles = F.percentile_approx(
        "kmh", [p / 100 for p in SPEED_PERCENTILES], accuracy
    )
    return (
        join_points_to_activities(
            compute_timed_steps(points), labelled_activities, mode(), among=points
        )
        .groupBy(MODE)
        .agg(
            F.count("*").alias("n_steps"),
            *[
                quantiles[index].alias(f"p{p}_kmh")
                for index, p in enumerate(SPEED_PERCENTILES)
            ],
        )
    )


def find_frequent_cells(
    points: DataFrame, min_share: float = 0.001, cell_degrees: float = FINE_CELL_DEGREES
) -> DataFrame:
    """Find cells containing at least ``min_share`` of all points, in one pass with bounded memory.

    The count error is at most a quarter of that threshold, so every cell that reaches it is
    returned, and no cell below half of it is. Partial sketches are merged in two stages.
    """
    n_counters = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4)))
    max_cells = F.lit(math.ceil(2 / min_share))
    cells = points.where(has_valid_coordinates()).select(
        cell_key(*grid_cell(cell_degrees)).alias("cell"),
        (F.spark_partition_id() % _MERGE_TASKS).alias("merge_task"),
    )
    partial_sketches = cells.groupBy("merge_task").agg(
        F.call_function("approx_top_k_accumulate", F.col("cell"), n_counters).alias(
            "sketch"
        ),
        F.count("*").alias("n_points"),
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("n_points").alias("total_points"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), max_cells)
    return (
        merged_sketch.select(F.inline(estimates), "total_points")
        .where(F.col("count") >= 0.75 * min_share * F.col("total_points"))
        .select(
            *unpack_cell_key("item"),
            F.col("count").alias("approx_points"),
            "total_points",
        )
    )
