"""The twelve standard analytical queries on a store, and a report that combines their results.

Rankings break ties by ascending key. A null user or year forms its own group and sorts last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.conventions import (
    GAP_SECONDS,
    MODE,
    duration_seconds,
    has_altitude,
    has_mode,
    mode,
)
from waytrace.functions.times import HOUR, in_year, seconds_between, whole_hours
from waytrace.operators import distances
from waytrace.operators.tracks import ORDER_BY_ID, rise, tracks, join_activities
from waytrace.primitives.groups import get_most_frequent, union_all
from waytrace.sources.scratch import checkpoint

# Centre and half-width, in degrees, of the bounding box around the central landmark.
LANDMARK_LATITUDE = 39.916
LANDMARK_LONGITUDE = 116.397
LANDMARK_HALF_WIDTH = 0.005

METRES_PER_FOOT = 0.3048

_ID_RANGE_BITS = 11


def table_counts(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Return a single row with the row count of each table."""
    return _count_rows(n_users=users, n_activities=activities, n_trackpoints=points)


def mean_activities_per_user(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Return mean activities over all users, rounded half up to four places; null if no users."""
    counts = _count_rows(n_activities=activities, n_users=users)
    mean = F.try_divide(*[F.col(name).cast("decimal(19)") for name in counts.columns])
    return counts.select(F.round(mean, 4).cast("double").alias("mean_activities"))


def most_active_users(activities: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` users by activity count."""
    return _order_by_score(_count_activities_by(activities, F.col("user_id"))).limit(k)


def users_by_mode(activities: DataFrame, transport_mode: str = "taxi") -> DataFrame:
    """Return the distinct users with an activity of the given transport mode."""
    return activities.where(has_mode(transport_mode)).select("user_id").distinct()


def mode_counts(activities: DataFrame) -> DataFrame:
    """Count activities per transport mode, most frequent first."""
    return _order_by_score(
        _count_activities_by(activities.where(F.isnotnull(MODE)), mode())
    )


def top_years_by_count(activities: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` start years by activity count."""
    return _order_by_score(_count_activities_by(activities, _start_year())).limit(k)


def top_years_by_hours(
    activities: DataFrame, k: int = 1, exact: bool = False
) -> DataFrame:
    """Return the top ``k`` start years by total recorded hours.

    Unless ``exact`` is set, each duration is truncated to whole hours, so 59 minutes count as zero.
    """
    seconds = duration_seconds()
    hours = F.sum(seconds) / HOUR if exact else F.sum(whole_hours(seconds))
    return _order_by_score(
        activities.groupBy(_start_year()).agg(hours.alias("total_hours"))
    ).limit(k)


def path_distance(
    activities: DataFrame,
    points: DataFrame,
    user_id: str = "112",
    transport_mode: str = "walk",
    year: int = 2008,
    bridge_activities: bool = True,
) -> DataFrame:
    """Return a single row with the total distance in km for a user, transport mode and start year.

    All matching points form one time-ordered path, so the distance between consecutive activities
    is included unless ``bridge_activities`` is false.
    """
    matching_activities = activities.where(
        (F.col("user_id") == user_id)
        & has_mode(transport_mode)
        & in_year("start_date_time", year)
    )
    path_points = checkpoint(
        distances.located_points(matching_activities, points, "user_id")
    )
    paths = distances.path_lengths(
        path_points, ["user_id" if bridge_activities else "activity_id"]
    )
    return paths.agg(F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"))


def altitude_gain(
    activities: DataFrame,
    points: DataFrame,
    k: int = 20,
    unit_scale: float | None = None,
) -> DataFrame:
    """Return the top ``k`` users by total ascent between known altitudes within activities.

    The gain is in the GPS loggers' unit, usually feet, multiplied by ``unit_scale`` if given. It is
    null for a user who has no activity with at least two known altitudes.
    """
    ascent = rise(F.col("previous.altitude").cast("bigint"), F.col("altitude"))
    activity_gains = (
        tracks(points, ORDER_BY_ID, ["altitude"], keep=has_altitude())
        .with_previous("altitude")
        .rows()
        .groupBy("activity_id")
        .agg(F.sum(ascent).alias("gain"))
    )
    total_gain = F.sum("gain") if unit_scale is None else F.sum("gain") * unit_scale
    per_user = join_activities(activity_gains, activities, "user_id").groupBy("user_id")
    return _order_by_score(per_user.agg(total_gain.alias("altitude_gain"))).limit(k)


def time_reversals(
    activities: DataFrame, points: DataFrame, min_gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count, per user, points at least ``min_gap_seconds`` older than the point with ``id - 1``.

    The previous point may belong to any activity, so most reversals occur at file boundaries.
    Use ``activities_with_gaps`` to find interrupted recordings.
    """
    # Partition by fixed id range. Replicate each range's last id into the next one for lag().
    bucket, next_id_bucket = (
        F.shiftright(F.try_add("id", F.lit(n)), _ID_RANGE_BITS) for n in (0, 1)
    )
    buckets = F.when(
        bucket != next_id_bucket, F.array(bucket, next_id_bucket)
    ).otherwise(F.array(bucket))
    previous = F.lag(F.struct("id", "date_time")).over(
        Window.partitionBy("range").orderBy("id")
    )
    reversals = (
        points.where(F.isnotnull("date_time"))
        .select("id", "activity_id", "date_time", F.explode(buckets).alias("range"))
        .withColumn("previous", previous)
        .where(F.col("previous.id") + 1 == F.col("id"))
        .where(seconds_between("date_time", "previous.date_time") >= min_gap_seconds)
        .groupBy("activity_id")
        .count()
    )
    per_user = join_activities(reversals, activities, "user_id").groupBy("user_id")
    return per_user.agg(F.sum("count").alias("reversal_count"))


def activities_with_gaps(
    activities: DataFrame, points: DataFrame, min_gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count, per user, activities with a gap of at least ``min_gap_seconds`` between points."""
    invalid_activities = (
        tracks(points, ORDER_BY_ID, ["date_time"], keep=F.isnotnull("date_time"))
        .with_previous("date_time")
        .rows()
        .where(seconds_between("previous.date_time", "date_time") >= min_gap_seconds)
        .select("activity_id")
        .distinct()
    )
    per_user = join_activities(invalid_activities, activities, "user_id").groupBy(
        "user_id"
    )
    return per_user.agg(F.count("*").alias("invalid_activities"))


def users_in_box(
    activities: DataFrame,
    points: DataFrame,
    latitude: float = LANDMARK_LATITUDE,
    longitude: float = LANDMARK_LONGITUDE,
    half_width: float = LANDMARK_HALF_WIDTH,
) -> DataFrame:
    """Return the users with a point strictly inside the bounding box around a position."""

    def is_within_bounds(name: str, centre: float) -> Column:
        # abs() is the exact filter. The slightly wider range enables Parquet predicate pushdown.
        margin = half_width + 1e-9
        value = F.col(name)
        return value.between(centre - margin, centre + margin) & (
            F.abs(value - centre) < half_width
        )

    points_in_box = points.where(
        is_within_bounds("latitude", latitude)
        & is_within_bounds("longitude", longitude)
    )
    activity_ids = points_in_box.select("activity_id").distinct()
    return (
        join_activities(activity_ids, activities, "user_id")
        .select("user_id")
        .distinct()
    )


def dominant_mode(activities: DataFrame) -> DataFrame:
    """Return each user's most frequent transport mode, ordered by user id."""
    modes = activities.select("user_id", mode())
    return get_most_frequent(modes, ["user_id"], MODE).orderBy("user_id")


def report(users: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """Combine all twelve results into rows of ``analysis, item, value, transportation_mode``."""
    counts = table_counts(users, activities, points)
    results = {
        "table_counts": counts.unpivot([], counts.columns, "item", "value"),
        "mean_activities_per_user": _label_as_overall(
            mean_activities_per_user(users, activities)
        ),
        "most_active_users": most_active_users(activities),
        "users_by_mode": users_by_mode(activities),
        "mode_counts": mode_counts(activities),
        "top_years_by_count": top_years_by_count(activities),
        "top_years_by_hours": top_years_by_hours(activities),
        "path_distance": _label_as_overall(path_distance(activities, points)),
        "altitude_gain": altitude_gain(activities, points),
        "time_reversals": time_reversals(activities, points),
        "users_in_box": users_in_box(activities, points),
        "dominant_mode": dominant_mode(activities),
    }
    return union_all(
        _to_report_rows(analysis, result) for analysis, result in results.items()
    )


def _to_report_rows(analysis: str, result: DataFrame) -> DataFrame:
    """Map the first column to ``item`` and the second, if any, to the mode or numeric ``value``."""
    item, *other_columns = result.columns
    details = [
        name if name == MODE else F.col(name).cast("double").alias("value")
        for name in other_columns
    ]
    return result.select(
        F.lit(analysis).alias("analysis"),
        F.col(item).cast("string").alias("item"),
        *details,
    )


def _label_as_overall(result: DataFrame) -> DataFrame:
    return result.select(F.lit("all").alias("item"), "*")


def _count_rows(**tables: DataFrame) -> DataFrame:
    counts = union_all(df.agg(F.count("*").alias(name)) for name, df in tables.items())
    return counts.agg(*[F.sum(name).alias(name) for name in tables])


def _start_year() -> Column:
    return F.year("start_date_time").alias("year")


def _count_activities_by(activities: DataFrame, key: Column) -> DataFrame:
    return activities.groupBy(key).agg(F.count("*").alias("activity_count"))


def _order_by_score(scores: DataFrame) -> DataFrame:
    key, score = scores.columns
    return scores.orderBy(F.desc_nulls_last(score), F.asc_nulls_last(key))
