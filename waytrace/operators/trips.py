"""Travel statistics per activity, user and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.conventions import (
    MODE,
    duration_seconds,
    mode,
    has_positive_duration,
)
from waytrace.functions.geo import EARTH_RADIUS_KM, coordinates, grid_cell
from waytrace.functions.times import (
    HOUR,
    seconds_between,
    speed_kmh,
    to_epoch,
    whole_hours,
)
from waytrace.operators.parsing import TIME_BOUND_COLUMNS
from waytrace.operators.tracks import (
    POSITION_COLUMNS,
    left_join_activity_metrics,
    compute_track_lengths,
    compute_track_totals,
    trip_ends,
    with_user_id,
)
from waytrace.primitives.groups import get_most_frequent
from waytrace.primitives.sequences import Sequences, after, before
from waytrace.sources.scratch import checkpoint

_HOURS_PER_WEEK = 168

# Offset of the Unix epoch (a Thursday) from Monday 00:00, in hours.
_EPOCH_HOUR_OF_WEEK = 72


def compute_yearly_totals(activities: DataFrame) -> DataFrame:
    """Aggregate activities, users and hours (truncated per activity and exact) by start year."""
    seconds = F.coalesce(duration_seconds(), F.lit(0))
    return (
        activities.where(F.isnotnull("start_date_time"))
        .groupBy(F.year("start_date_time").alias("year"))
        .agg(
            F.count("*").alias("activity_count"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum(whole_hours(seconds)).alias("whole_hours"),
            (F.sum(seconds) / HOUR).alias("exact_hours"),
        )
    )


def activity_summary(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return each activity's distance, duration, mean and maximum speed, and altitude gain."""
    return (
        left_join_activity_metrics(activities, compute_track_totals(points))
        .fillna({"n_points": 0, "distance_km": 0.0})
        .select(
            "activity_id",
            "user_id",
            mode(),
            "n_points",
            "distance_km",
            duration_seconds().alias("duration_seconds"),
            speed_kmh("distance_km", duration_seconds()).alias("mean_kmh"),
            "max_kmh",
            "altitude_gain",
        )
    )


def build_user_profiles(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each user's activity count, regularity, total distance and most frequent mode."""
    distances = (
        with_user_id(compute_track_lengths(points), activities)
        .groupBy("user_id")
        .agg(F.sum("distance_km").alias("distance_km"))
    )
    modes = activities.select("user_id", mode().alias("top_mode"))
    return (
        users.select(F.col("id").alias("user_id"))
        .join(_compute_user_regularity(activities), "user_id", "left")
        .join(distances, "user_id", "left")
        .join(get_most_frequent(modes, ["user_id"], "top_mode"), "user_id", "left")
        .fillna(0)
    )


def _compute_user_regularity(activities: DataFrame) -> DataFrame:
    """Compute ``n_activities``, ``active_days`` and ``longest_streak`` (in days) per user."""
    daily_counts = activities.groupBy(
        "user_id", F.col("start_date_time").cast("date").alias("day")
    ).count()
    # Gaps and islands: with at most one row per user and day, day - rank is constant in a streak.
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        daily_counts.withColumn("streak", F.unix_date("day") - rank)
        .groupBy("user_id", "streak")
        .agg(F.sum("count").alias("n_activities"), F.count("day").alias("n_days"))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("n_activities").alias("n_activities"),
        F.sum("n_days").alias("active_days"),
        F.max("n_days").alias("longest_streak"),
    )


def compute_mobility_metrics(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the radius of gyration and location entropy of each user's trip endpoints.

    ``gyration_km`` is the root mean square distance of the endpoints from their centroid, computed
    in 3D to handle the antimeridian. ``entropy_bits`` is the entropy of their grid cells.
    """
    latitude, longitude = map(F.radians, coordinates())
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    gyration = EARTH_RADIUS_KM * F.sqrt(sum(map(F.var_pop, unit_vector)))
    endpoints = checkpoint(
        with_user_id(trip_ends(points), activities).select("user_id", *POSITION_COLUMNS)
    )
    user_gyration = endpoints.groupBy("user_id").agg(gyration.alias("gyration_km"))
    n_endpoints = F.sum("count")
    entropy = (
        F.log2(n_endpoints) - F.sum(F.col("count") * F.log2("count")) / n_endpoints
    )
    return (
        endpoints.groupBy("user_id", *grid_cell())
        .count()
        .groupBy("user_id")
        .agg(
            n_endpoints.alias("n_ends"),
            F.count("*").alias("n_cells"),
            entropy.alias("entropy_bits"),
        )
        .join(user_gyration, "user_id")
    )


def compute_monthly_mode_share(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Compute trip count and distance per start month and mode, with shares of monthly totals."""
    valid_activities = activities.where(
        F.isnotnull(MODE) & F.isnotnull("start_date_time")
    )
    month = F.trunc(F.col("start_date_time").cast("date"), "month").alias("month")
    totals = (
        left_join_activity_metrics(valid_activities, compute_track_lengths(points))
        .groupBy(month, mode())
        .agg(
            F.count("*").alias("activity_count"),
            F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        )
    )
    month_window = Window.partitionBy("month")
    shares = {"activity_share": "activity_count", "distance_share": "distance_km"}
    return totals.withColumns(
        {
            name: F.try_divide(metric, F.sum(metric).over(month_window))
            for name, metric in shares.items()
        }
    )


def aggregate_by_hour_of_week(activities: DataFrame) -> DataFrame:
    """Sum recorded seconds and count activities per mode, weekday (1 is Monday) and hour.

    An activity yields at most one row per hour of the week, even if it spans several weeks.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("clock_hour")
    first_hour = F.floor(start / HOUR)
    last_hour = F.floor((end - 1) / HOUR)
    hours = F.sequence(first_hour, F.least(last_hour, first_hour + _HOURS_PER_WEEK - 1))
    occurrences = F.floor((last_hour - hour) / _HOURS_PER_WEEK) + 1
    seconds_before_start = F.when(
        hour == first_hour, start - first_hour * HOUR
    ).otherwise(0)
    contains_end = (last_hour - hour) % _HOURS_PER_WEEK == 0
    seconds_after_end = F.when(contains_end, (last_hour + 1) * HOUR - end).otherwise(0)
    hour_of_week = F.pmod(hour + _EPOCH_HOUR_OF_WEEK, F.lit(_HOURS_PER_WEEK))
    return (
        activities.where(has_positive_duration())
        .select(mode(), *map(to_epoch, TIME_BOUND_COLUMNS))
        .toDF(MODE, "start", "end")
        .withColumn("clock_hour", F.explode(hours))
        .groupBy(
            MODE,
            (F.floor(hour_of_week / 24) + 1).cast("int").alias("weekday"),
            (hour_of_week % 24).cast("int").alias("hour"),
        )
        .agg(
            F.sum(occurrences * HOUR - seconds_before_start - seconds_after_end).alias(
                "recorded_seconds"
            ),
            F.count("*").alias("n_activities"),
        )
    )


def count_mode_transfers(
    activities: DataFrame, max_wait_seconds: int = 1800
) -> DataFrame:
    """Count transfers per mode pair: a user's consecutive activities within the maximum wait."""
    trips = activities.where(F.isnotnull("user_id") & (duration_seconds() >= 0))
    wait_seconds = seconds_between("end_date_time", "next.start_date_time")
    return (
        Sequences.of(
            trips.select("id", "user_id", mode(), *TIME_BOUND_COLUMNS),
            ["user_id"],
            [TIME_BOUND_COLUMNS[0], "id"],
        )
        .with_next(MODE, "start_date_time")
        .rows()
        .select("user_id", MODE, f"next.{MODE}", wait_seconds)
        .toDF("user_id", "from_mode", "to_mode", "wait")
        .dropna()
        .where(F.col("wait").between(0, max_wait_seconds))
        .groupBy("from_mode", "to_mode")
        .agg(
            F.count("*").alias("n_transfers"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("wait").alias("mean_wait_seconds"),
        )
    )


def summarise_activity_overlaps(activities: DataFrame) -> DataFrame:
    """Return each user's overlapping activity count, summed duration and distinct time covered.

    When sorted by start time, an activity overlaps another if and only if an earlier one ends
    after it starts or the next one starts before it ends. This avoids a self-join.
    """
    intervals = (
        activities.where(F.isnotnull("user_id") & has_positive_duration())
        .select("id", "user_id", *map(to_epoch, TIME_BOUND_COLUMNS))
        .toDF("id", "user_id", "start", "end")
    )
    start = F.col("start")
    end = F.col("end")
    max_previous_end = F.col("busy_until")
    return (
        Sequences.of(intervals, ["user_id"], ["start", "id"])
        .scan(busy_until=before("max", end), next_start=after("adjacent", start))
        .rows()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_activities"),
            F.count_if((max_previous_end > start) | (F.col("next_start") < end)).alias(
                "n_overlapping"
            ),
            F.sum(end - start).alias("summed_seconds"),
            F.sum(
                F.greatest(end, max_previous_end) - F.greatest(start, max_previous_end)
            ).alias("covered_seconds"),
        )
    )
