"""Common views of the point table used by most analyses: tracks, steps and endpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS, is_valid_point, known_altitude
from waytrace.functions.geo import haversine_km
from waytrace.functions.times import seconds_between, speed_kmh
from waytrace.primitives.groups import salt_skewed_join
from waytrace.primitives.sequences import Sequences, before
from waytrace.primitives.sizing import fits_broadcast

# Sort keys for a track: source file order and chronological order.
ORDER_BY_ID = ("id",)
ORDER_BY_TIME = ("date_time", "id")

POSITION_COLUMNS = ("latitude", "longitude")
GPS_FIX_COLUMNS = ("date_time", *POSITION_COLUMNS)


def tracks(
    points: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    keep: Column | None = None,
    of: DataFrame | None = None,
) -> Sequences:
    """Group the points matching ``keep`` into one sequence per activity, sorted by ``order_by``.

    ``columns`` lists extra columns to select. If ``of`` is given, only its activities are included.
    """
    activity_points = points.where(F.isnotnull("activity_id"))
    filtered_points = activity_points if keep is None else activity_points.where(keep)
    if of is not None:
        filtered_points = filtered_points.join(
            of.selectExpr("id AS activity_id"), "activity_id", "left_semi"
        )
    required_columns = dict.fromkeys(["activity_id", *order_by, *columns])
    # Counting before the filters reads a single column, and an upper bound is all that is needed.
    group_sizes = activity_points.groupBy("activity_id").count()
    return Sequences.of(
        filtered_points.select(*required_columns),
        ["activity_id"],
        order_by,
        group_sizes,
    )


def build_usable_tracks(points: DataFrame, order_by: Sequence[str]) -> Sequences:
    return tracks(points, order_by, GPS_FIX_COLUMNS, is_valid_point())


def with_steps(sequences: Sequences) -> Sequences:
    """Add the ``previous`` GPS fix and the ``km`` and ``seconds`` since it; null on a first point."""
    return sequences.with_previous(*GPS_FIX_COLUMNS).with_columns(
        **_build_step_metrics()
    )


def steps(
    points: DataFrame,
    order_by: Sequence[str] = ORDER_BY_ID,
    of: DataFrame | None = None,
) -> DataFrame:
    """Return each valid point with the distance and elapsed time from the previous one."""
    return with_steps(
        tracks(points, order_by, GPS_FIX_COLUMNS, is_valid_point(), of)
    ).rows()


def compute_timed_steps(points: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Return the steps with a positive duration below the gap threshold, with their ``kmh``."""
    return filter_timed_steps(steps(points, ORDER_BY_ID, of))


def filter_timed_steps(steps_df: DataFrame) -> DataFrame:
    """Like ``compute_timed_steps``, but for rows that already have step metrics."""
    timed_steps = steps_df.where(F.col("seconds").between(1, GAP_SECONDS - 1))
    return timed_steps.withColumn("kmh", speed_kmh("km", "seconds"))


def with_steps_and_rises(sequences: Sequences) -> Sequences:
    """Add ``km``, ``seconds`` and ``rise`` to unfiltered points in a single pass.

    Steps are measured between valid points and ``rise`` between known altitudes, each skipping
    any points in between.
    """
    masked = sequences.with_columns(
        fix=F.when(is_valid_point(), F.struct(*GPS_FIX_COLUMNS)), known=known_altitude()
    )
    return masked.scan(
        previous=before("nearest", "fix"), known_before=before("nearest", "known")
    ).with_columns(
        rise=rise(F.col("known_before"), F.col("known")), **_build_step_metrics("fix")
    )


def rise(previous_altitude: Column, altitude: Column) -> Column:
    """Return the altitude gain: 0 for a descent, and null if either altitude is null."""
    return F.when(altitude < previous_altitude, 0).otherwise(
        altitude - previous_altitude
    )


def compute_track_totals(points: DataFrame) -> DataFrame:
    """Compute valid ``n_points``, ``distance_km``, ``max_kmh`` and ``altitude_gain`` per activity."""
    steps_df = with_steps_and_rises(
        tracks(points, ORDER_BY_ID, [*GPS_FIX_COLUMNS, "altitude"])
    ).rows()
    return steps_df.groupBy("activity_id").agg(
        F.count("fix").alias("n_points"),
        F.sum("km").alias("distance_km"),
        F.max(speed_kmh("km", "seconds")).alias("max_kmh"),
        F.sum("rise").alias("altitude_gain"),
    )


def compute_track_lengths(points: DataFrame) -> DataFrame:
    """Compute the total ``distance_km`` per ``activity_id``; null for a single-point track."""
    return steps(points).groupBy("activity_id").agg(F.sum("km").alias("distance_km"))


def get_track_endpoints(
    points: DataFrame, order_by: Sequence[str], min_points: int = 2
) -> DataFrame:
    """Return the ``first`` and ``last`` valid point of each activity with at least ``min_points``."""
    fields = list(dict.fromkeys([*order_by, *GPS_FIX_COLUMNS]))
    if len(order_by) == 1:
        # Fixed-width buffers allow hash aggregation; a struct would force sort-based aggregation.
        first, last = (
            F.struct(*[agg_func(name, order_by[0]).alias(name) for name in fields])
            for agg_func in (F.min_by, F.max_by)
        )
    else:
        first = F.min(F.struct(*fields))
        last = F.max(F.struct(*fields))
    return (
        points.where(is_valid_point())
        .groupBy("activity_id")
        .agg(first.alias("first"), last.alias("last"), F.count("*").alias("n_points"))
        .where(F.col("n_points") >= min_points)
    )


def trip_ends(points: DataFrame) -> DataFrame:
    """Return a start row and an end row, by file order, per activity with at least two valid points."""
    return get_track_endpoints(points, ORDER_BY_ID).select(
        "activity_id", F.inline(F.array("first", "last"))
    )


def join_activities(
    df: DataFrame, activities: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join the given activity columns on ``activity_id``, dropping unmatched rows."""
    return df.join(
        activities.select(F.col("id").alias("activity_id"), *columns), "activity_id"
    )


def with_user_id(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Add the ``user_id`` of each row's activity, dropping the rows that have no user."""
    return join_activities(df, activities.where(F.isnotnull("user_id")), "user_id")


def join_points_to_activities(
    df: DataFrame,
    activities: DataFrame,
    *columns: Column | str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_activities``, but handles skew in point-level rows, which need a point ``id``.

    Activities are broadcast if they fit. Otherwise the join keys of the longest tracks are salted.
    Skew is detected by counting ``df``; if that is expensive, pass a superset of its points as
    ``among`` to count instead.
    """
    activity_lookup = activities.select(F.col("id").alias("activity_id"), *columns)
    if fits_broadcast(df.sparkSession, activity_lookup.count()):
        return df.join(F.broadcast(activity_lookup), "activity_id")
    activity_points = (df if among is None else among).where(F.isnotnull("activity_id"))
    key_counts = activity_points.groupBy("activity_id").agg(
        F.count("*").alias("n_pairs")
    )
    df, activity_lookup, join_keys = salt_skewed_join(
        df, activity_lookup, key_counts, ["id"]
    )
    return df.join(activity_lookup, join_keys).drop(*join_keys[1:])


def get_user_points(points: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the valid points that belong to a user, with their ``user_id``."""
    user_activities = activities.where(F.isnotnull("user_id"))
    return join_points_to_activities(
        points.where(is_valid_point()), user_activities, "user_id", among=points
    )


def left_join_activity_metrics(activities: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join ``metrics`` onto the activities, renaming their ``id`` to ``activity_id``."""
    return activities.withColumnRenamed("id", "activity_id").join(
        metrics, "activity_id", "left"
    )


def _build_step_metrics(end_column: str | None = None) -> dict[str, Column]:
    time_column = f"{end_column}.date_time" if end_column else "date_time"
    return {
        "km": haversine_km("previous", end_column),
        "seconds": seconds_between("previous.date_time", time_column),
    }
