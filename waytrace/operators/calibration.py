"""Jointly estimate ground levels and altimeter offsets from track crossings.

An observed altitude is modelled as the cell's ground level plus the activity's offset. Both are
fitted by least squares, with L2 regularisation on the offsets to make the solution unique. The
optimal ground level is a mean, so it can be eliminated, leaving one linear system in the offsets.
The conjugate gradient method solves it in far fewer iterations than alternating least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, has_altitude, has_mode, is_valid_point
from waytrace.functions.geo import (
    FINE_CELL_DEGREES,
    cell_key,
    unpack_cell_key,
    grid_cell,
)
from waytrace.operators.tracks import join_points_to_activities
from waytrace.primitives.bipartite import PackedEdges, packed_links
from waytrace.primitives.groups import (
    join_lookup,
    join_lookup_uncached,
    median,
    compute_median_bounds,
)
from waytrace.primitives.sequences import BLOCK_COLUMN, Sequences
from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.sources.scratch import checkpoint

# Activities are ordered from south to north within strips that are this many cells wide.
_STRIP_CELLS = 32


def filter_ground_points(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return valid points with a known altitude, excluding flights."""
    ground_activities = activities.where(F.isnull(MODE) | ~has_mode("airplane"))
    return join_points_to_activities(
        points.where(is_valid_point() & has_altitude()), ground_activities, among=points
    )


def calibrate(points: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Return median ``observed``, ``ground_level`` and ``altitude_offset`` per activity and cell.

    Each ground level is optimal given the offsets, and each offset is within ``tolerance`` of its
    optimum given the ground levels.
    """
    cell = cell_key(*grid_cell(FINE_CELL_DEGREES)).alias("cell")
    altitudes = points.select("activity_id", cell, F.col("altitude").cast("double"))
    median_bounds = compute_median_bounds(
        altitudes, ["activity_id", "cell"], "altitude"
    )
    observed = checkpoint(
        median_bounds.select("activity_id", "cell", median().alias("observed"))
    )
    fitted = observed.join(
        prepare_lookup_table(_estimate_offsets(observed, tolerance)),
        "activity_id",
        "left",
    )
    fitted = fitted.fillna(0.0, "altitude_offset")
    ground_levels = fitted.groupBy("cell").agg(
        F.expr("avg(observed - altitude_offset) AS ground_level")
    )
    return join_lookup(fitted, ground_levels, ["cell"], ["activity_id"]).select(
        "activity_id",
        *unpack_cell_key("cell"),
        "observed",
        "ground_level",
        "altitude_offset",
    )


def apply_calibration(points: DataFrame, calibration: DataFrame) -> DataFrame:
    """Subtract each activity's offset from its points' altitudes, which become doubles."""
    offsets = prepare_lookup_table(
        calibration.select("activity_id", "altitude_offset").distinct()
    )
    with_offsets = points.join(offsets, "activity_id")
    altitude = F.col("altitude") - F.col("altitude_offset")
    return with_offsets.withColumn("altitude", altitude).select(points.columns)


def _estimate_offsets(observed: DataFrame, tolerance: float) -> DataFrame:
    """Estimate offsets for activities that share a cell. Others are omitted; their offset is 0."""
    shared_visits = _shared_cell_visits(observed)
    state = checkpoint(
        shared_visits.groupBy("activity_id").agg(
            F.collect_set("part").alias("parts"),
            F.expr("count(*) + 1 AS weight"),
            F.expr("1 + sum(1 - 1 / n_visits) AS diagonal"),
            F.expr("sum(excess) AS residual"),
            *[
                F.lit(0.0).alias(name)
                for name in ("altitude_offset", "direction", "response")
            ],
        )
    )
    with packed_links(shared_visits, ["activity_id", "cell"]) as edges:
        return _solve_conjugate_gradient(state, edges, tolerance)


def _shared_cell_visits(observed: DataFrame) -> DataFrame:
    """Return visits to shared cells, with their deviation from the cell mean as ``excess``.

    Nearby activities get the same partition (``part``), so each cell spans few partitions.
    """
    cell_stats = observed.groupBy("cell").agg(
        F.expr("sum(observed) total"), F.expr("count(*) n_visits")
    )
    min_cells = observed.groupBy("activity_id").agg(F.min("cell").alias("home"))
    x, y = unpack_cell_key("home")
    visits = (
        join_lookup_uncached(
            observed, cell_stats.where("n_visits > 1"), ["cell"], ["activity_id"]
        )
        .selectExpr(
            "activity_id", "cell", "n_visits", "observed - total / n_visits AS excess"
        )
        .join(prepare_lookup_table(min_cells), "activity_id")
        .withColumn("home", cell_key(F.floor(x / _STRIP_CELLS), y))
    )
    ordered = Sequences.single(
        visits, ["home", "activity_id", "cell"], observed.count()
    )
    return ordered.with_columns(part=F.col(BLOCK_COLUMN)).rows()


def _solve_conjugate_gradient(
    state: DataFrame, edges: PackedEdges, tolerance: float
) -> DataFrame:
    """Solve with the Chronopoulos-Gear variant, which needs one global reduction per iteration."""

    def with_matrix_product(state: DataFrame) -> DataFrame:
        """Add ``product``, the system matrix times the preconditioned residual."""
        vector = state.select(
            F.explode("parts").alias("part"),
            "activity_id",
            scaled_residual.alias("value"),
        )
        cell_means = edges.sums(vector, "activity_id", "cell").withColumn(
            "value", cell_mean
        )
        by_activity = edges.sums(cell_means, "cell", "activity_id").groupBy(
            "activity_id"
        )
        joined = state.join(
            by_activity.agg(F.sum("total").alias("shared")), "activity_id"
        )
        product = F.col("weight") * scaled_residual - F.col("shared")
        return joined.withColumn("product", product).drop("shared")

    scaled_residual = F.col("residual") / F.col("diagonal")
    cell_window = Window.partitionBy("cell")
    cell_mean = F.sum("total").over(cell_window) / F.sum("n").over(cell_window)
    prev_norm_sq = step_size = float("inf")
    while True:
        state = checkpoint(with_matrix_product(state))
        max_error, norm_sq, curvature = state.select(
            F.expr("max(abs(residual) / weight)"),
            *[F.sum(F.col(name) * scaled_residual) for name in ("residual", "product")],
        ).first()
        if max_error is None or max_error <= tolerance:
            return state.select("activity_id", "altitude_offset")
        beta = norm_sq / prev_norm_sq
        step_size = norm_sq / (curvature - beta * norm_sq / step_size)
        prev_norm_sq = norm_sq
        direction = scaled_residual + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("response")
        state = state.withColumns(
            {
                "direction": direction,
                "response": direction_product,
                "altitude_offset": F.col("altitude_offset") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_product,
            }
        )
