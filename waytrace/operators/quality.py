"""Data quality checks beyond key constraints: GPS logger errors and implausible mode labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS, MODE, mode
from waytrace.functions.times import speed_kmh
from waytrace.operators.cleaning import MAX_KMH
from waytrace.operators.tracks import (
    ORDER_BY_ID,
    GPS_FIX_COLUMNS,
    left_join_activity_metrics,
    join_points_to_activities,
    compute_timed_steps,
    tracks,
    join_activities,
    with_steps_and_rises,
)

# The maximum speed, in km/h, that each mode can sustain over a whole trip.
TOP_SPEEDS = {
    "walk": 9,
    "run": 22,
    "bike": 40,
    "bus": 100,
    "subway": 100,
    "car": 160,
    "taxi": 160,
    "motorcycle": 160,
    "boat": 80,
    "train": 350,
    "airplane": 1200,
}


def summarise_recording_quality(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return each user's recording error counts by type and mean sampling interval.

    Steps are computed in file order. A jump is a step faster than any plausible ground speed.
    """
    seconds = F.col("seconds")
    sampling_interval = F.when(seconds.between(1, GAP_SECONDS - 1), seconds)
    counts = {
        "n_points": F.count("*"),
        "n_unusable": F.count_if(F.isnull("fix")),
        "n_without_altitude": F.count_if(F.isnull("known")),
        "n_same_second": F.count_if(seconds == 0),
        "n_back_in_time": F.count_if(seconds < 0),
        "n_gaps": F.count_if(seconds >= GAP_SECONDS),
        "n_jumps": F.count_if(speed_kmh("km", "seconds") > MAX_KMH),
    }
    activity_metrics = (
        with_steps_and_rises(
            tracks(points, ORDER_BY_ID, [*GPS_FIX_COLUMNS, "altitude"])
        )
        .rows()
        .groupBy("activity_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.count(sampling_interval).alias("n_steps"),
            F.sum(sampling_interval).alias("seconds"),
        )
    )
    return (
        join_activities(activity_metrics, activities, "user_id")
        .groupBy("user_id")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.try_divide(F.sum("seconds"), F.sum("n_steps")).alias("mean_step_seconds"),
        )
    )


def check_mode_plausibility(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the fraction of each activity's recorded time spent above its mode's top speed.

    The label is flagged ``doubtful`` when the fraction exceeds 0.5. Weighting by time prevents
    isolated position errors, however large, from triggering the flag. Both columns are null for
    activities with no timed steps or no mode with a known top speed.
    """
    top_speeds = F.map_from_arrays(
        F.lit(list(TOP_SPEEDS)), F.lit(list(TOP_SPEEDS.values()))
    )
    activity_limits = activities.select("id", "user_id", mode()).withColumn(
        "top_kmh", F.try_element_at(top_speeds, MODE)
    )
    seconds_over_limit = F.when(
        F.col("kmh") > F.col("top_kmh"), F.col("seconds")
    ).otherwise(0)
    known_limits = activity_limits.dropna(subset="top_kmh")
    over_limit_fractions = (
        join_points_to_activities(
            compute_timed_steps(points), known_limits, "top_kmh", among=points
        )
        .groupBy("activity_id")
        .agg((F.sum(seconds_over_limit) / F.sum("seconds")).alias("share_too_fast"))
    )
    return left_join_activity_metrics(activity_limits, over_limit_fractions).withColumn(
        "doubtful", F.col("share_too_fast") > 0.5
    )
