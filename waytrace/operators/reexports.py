"""Detect changes in re-exports of already ingested files and replace the affected tracks.

A valid file has a bounded number of points, so they are collected and compared as a single array.
Stored tracks can be any length, so they are only compared when their length matches the export's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.operators import ingest, parsing
from waytrace.operators.parsing import (
    BAD_RECORD,
    TIME_BOUND_COLUMNS,
    FILE_KEY,
    POINT_VALUE_COLUMNS,
    TRACK_HEADER_LINES,
)
from waytrace.operators.track_files import MAX_POINTS, summarise_files
from waytrace.operators.tracks import join_activities
from waytrace.primitives.groups import join_lookup, union_all
from waytrace.primitives.sequences import Sequences, before
from waytrace.primitives.sizing import broadcast_if_small, prepare_lookup_table
from waytrace.schema import ACTIVITIES, REJECTS, TRACKPOINTS, Table
from waytrace.sources.scratch import checkpoint

REJECTED = "rejected"
UNCHANGED = "unchanged"
REPLACED = "replaced"


@dataclass(frozen=True)
class ReexportComparison:
    """The result of comparing re-exported files with stored tracks.

    ``outcomes`` contains ``activity_id, outcome, n_points_before`` and any replacement ``points``.
    """

    outcomes: DataFrame
    rejects: DataFrame

    @property
    def changed(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == REPLACED).select(
            "activity_id", "points"
        )


def compare_reexports(
    track_lines: DataFrame,
    activities: DataFrame,
    points: DataFrame,
    max_points: int = MAX_POINTS,
) -> ReexportComparison:
    """Compare each re-exported activity with its file. Duplicates are compared independently."""
    files = checkpoint(summarise_files(track_lines))
    files = files.join(activities.select(FILE_KEY).distinct(), FILE_KEY, "left_semi")
    files = checkpoint(files.withColumn("reason", ingest.file_fault(max_points)))
    valid_files = prepare_lookup_table(
        files.where(F.isnull("reason")).select(FILE_KEY).toDF("user_id", "file_name")
    )
    is_data_line = F.col("line_no").between(
        TRACK_HEADER_LINES + 1, TRACK_HEADER_LINES + max_points
    )
    lines = track_lines.where(is_data_line).join(
        valid_files, valid_files.columns, "left_semi"
    )
    parsed_lines = checkpoint(parsing.parse_track_lines(lines))

    has_bad_record = F.bool_or(F.col("reason").eqNullSafe(BAD_RECORD))
    valid_track = F.when(~has_bad_record, _collect_track("line_no", F.isnull("reason")))
    parsed_files = parsed_lines.groupBy(FILE_KEY).agg(
        has_bad_record.alias("is_broken"), valid_track.alias("points")
    )
    exports = files.join(parsed_files, FILE_KEY, "left").select(*FILE_KEY, "points")
    activity_files = activities.selectExpr("id AS activity_id", *FILE_KEY)
    weight = F.coalesce(F.array_size("points"), F.lit(1))
    activity_files = checkpoint(
        join_lookup(activity_files, exports, FILE_KEY, ["activity_id"], weight=weight)
    )

    rejected_files = files.where(F.isnotnull("reason")).select(*FILE_KEY, "reason")
    rejects = union_all(
        [ingest.line_rejects(parsed_lines, parsed_files), rejected_files]
    ).select(REJECTS.columns)
    return ReexportComparison(
        checkpoint(_classify_outcomes(activity_files, points)), rejects
    )


def replaced(
    activities: DataFrame, points: DataFrame, changed: DataFrame, last_point_id: int
) -> dict[Table, DataFrame]:
    """Return the activity and trackpoint tables with the ``changed`` tracks replaced.

    New point ids are assigned sequentially after ``last_point_id``, in activity order.
    """
    n_changed = changed.count()
    endpoint_times = [F.element_at("points", index)["date_time"] for index in (1, -1)]
    bounds = changed.select("activity_id", F.array(endpoint_times).alias("bounds"))
    bounds = broadcast_if_small(bounds, n_changed)
    new_bounds = {
        name: F.coalesce(F.col("bounds")[n], name)
        for n, name in enumerate(TIME_BOUND_COLUMNS)
    }
    activities = activities.join(bounds.toDF("id", "bounds"), "id", "left").withColumns(
        new_bounds
    )

    new_points = (
        Sequences.single(changed, ["activity_id"], n_changed)
        .scan(n_earlier=before("sum", F.size("points")))
        .rows()
        .select(
            "activity_id", "n_earlier", F.posexplode("points").alias("index", "point")
        )
        .withColumn(
            "id", F.zeroifnull("n_earlier") + F.col("index") + last_point_id + 1
        )
        .select("id", "activity_id", "point.*")
    )
    points = points.join(bounds, "activity_id", "left_anti").unionByName(new_points)
    return {ACTIVITIES: activities.select(ACTIVITIES.columns), TRACKPOINTS: points}


def report(outcomes: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return each outcome with its activity's time bounds, ``n_points`` and ``first_point_id``."""
    outcomes = outcomes.drop("points")
    point_stats = _filter_by_activities(points, outcomes).groupBy("activity_id")
    point_stats = point_stats.agg(
        F.count("*").alias("n_points"), F.min("id").alias("first_point_id")
    )
    return (
        join_activities(outcomes, activities, *TIME_BOUND_COLUMNS)
        .join(point_stats, "activity_id", "left")
        .fillna({"n_points": 0})
        .select(
            "activity_id",
            "outcome",
            *TIME_BOUND_COLUMNS,
            "n_points_before",
            "n_points",
            "first_point_id",
        )
    )


def _classify_outcomes(exports: DataFrame, points: DataFrame) -> DataFrame:
    point_counts = (
        _filter_by_activities(points, exports)
        .groupBy("activity_id")
        .agg(F.count("*").alias("n_points_before"))
    )
    exports = checkpoint(
        exports.join(point_counts, "activity_id", "left").fillna({"n_points_before": 0})
    )
    same_length_exports = exports.where(
        F.array_size("points") == F.col("n_points_before")
    )
    track = _collect_track("id", F.lit(True)).alias("stored")
    stored_tracks = (
        _filter_by_activities(points, same_length_exports)
        .groupBy("activity_id")
        .agg(track)
    )
    outcome = (
        F.when(F.isnull("points"), REJECTED)
        .when(F.col("points") == F.col("stored"), UNCHANGED)
        .otherwise(REPLACED)
    )
    return exports.join(stored_tracks, "activity_id", "left").select(
        "activity_id",
        outcome.alias("outcome"),
        "n_points_before",
        F.when(outcome == REPLACED, F.col("points")).alias("points"),
    )


def _collect_track(order_by: str, condition: Column) -> Column:
    """Collect the values of points matching ``condition`` into an array sorted by ``order_by``."""
    point = F.when(
        condition, F.struct(order_by, F.struct(*POINT_VALUE_COLUMNS).alias("point"))
    )
    return F.sort_array(F.collect_list(point))["point"]


def _filter_by_activities(
    points: DataFrame, selected_activities: DataFrame
) -> DataFrame:
    ids = broadcast_if_small(
        selected_activities.select("activity_id"), selected_activities.count()
    )
    return points.join(ids, "activity_id", "left_semi")
