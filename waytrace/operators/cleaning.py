"""GPS track cleaning: point validation, altitude interpolation, segmentation and resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS, is_valid_point, known_altitude
from waytrace.functions.geo import haversine_km
from waytrace.functions.times import (
    MINUTE,
    from_epoch,
    seconds_between,
    speed_kmh,
    to_epoch,
)
from waytrace.operators.tracks import (
    ORDER_BY_ID,
    ORDER_BY_TIME,
    GPS_FIX_COLUMNS,
    tracks,
    build_usable_tracks,
    with_steps,
)
from waytrace.primitives.sequences import Sequences, after, before, running_count
from waytrace.schema import TRACKPOINTS

KEPT = "kept"
MAX_KMH = 300.0


def classify_points(points: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Assign each point the first ``status`` that applies.

    ``unusable``: the activity, timestamp or valid coordinates are missing.
    ``repeat``: a point with a lower id has the same activity and timestamp.
    ``spike``: the speeds to and from the point exceed ``max_kmh``, but skipping it would not.
    ``kept``: all other points.
    """

    def exceeds_max_speed(start: str, end: str) -> Column:
        seconds = seconds_between(f"{start}.date_time", f"{end}.date_time")
        return speed_kmh(haversine_km(start, end), seconds) > max_kmh

    is_spike = (
        exceeds_max_speed("previous", "fix")
        & exceeds_max_speed("fix", "next")
        & ~exceeds_max_speed("previous", "next")
    )
    classified = (
        _flag_duplicates(
            tracks(points, ORDER_BY_TIME, TRACKPOINTS.columns, is_valid_point())
        )
        .with_columns(fix=F.when(~F.col("repeat"), F.struct(*GPS_FIX_COLUMNS)))
        .scan(previous=before("nearest", "fix"), next=after("nearest", "fix"))
        .with_columns(
            status=F.when(F.col("repeat"), "repeat")
            .when(is_spike, "spike")
            .otherwise(KEPT)
        )
        .rows()
        .select(*TRACKPOINTS.columns, "status")
    )
    return classified.unionByName(get_unusable_points(points))


def get_unusable_points(points: DataFrame) -> DataFrame:
    """Return the points that fail validation, with ``status`` set to ``unusable``."""
    unusable = points.where(~is_valid_point().eqNullSafe(True))
    return unusable.select(*TRACKPOINTS.columns, F.lit("unusable").alias("status"))


def point_statuses(
    passed: DataFrame, quarantined: DataFrame, passed_status: str
) -> DataFrame:
    """Return ``id, activity_id, status`` for the union of passed and quarantined points."""
    columns = ["id", "activity_id", "status"]
    passed = passed.withColumn("status", F.lit(passed_status))
    return passed.select(columns).union(quarantined.select(columns))


def fill_missing_altitudes(points: DataFrame) -> DataFrame:
    """Linearly interpolate missing altitudes by row position within each track.

    The ends of a track are filled with the nearest known altitude. Estimates are truncated.
    """
    rows_back = F.col("position") - F.col("below.position")
    rows_ahead = F.col("above.position") - F.col("position")
    weighted_sum = F.col("below.known") * rows_ahead + F.col("above.known") * rows_back
    interpolated = F.call_function("div", weighted_sum, rows_back + rows_ahead)
    altitude = F.coalesce("known", interpolated, "below.known", "above.known")
    return (
        tracks(points, ORDER_BY_ID, ["altitude"])
        .scan(position=running_count())
        .with_columns(known=known_altitude())
        .with_columns(
            support=F.when(F.isnotnull("known"), F.struct("position", "known"))
        )
        .scan(below=before("nearest", "support"), above=after("nearest", "support"))
        .with_columns(altitude=altitude.cast("int"))
        .with_columns(estimated=F.isnull("known") & F.isnotnull("altitude"))
        .rows()
        .select("id", "activity_id", "altitude", "estimated")
    )


def split_at_gaps(points: DataFrame, min_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Split activities at recording gaps and return one row per segment, numbered from 1."""
    is_continuous = F.col("seconds") < min_gap_seconds
    return (
        with_steps(build_usable_tracks(points, ORDER_BY_TIME))
        .scan(segment_no=running_count(F.isnull("seconds") | ~is_continuous))
        .rows()
        .groupBy("activity_id", F.col("segment_no").cast("int").alias("segment_no"))
        .agg(
            F.min("date_time").alias("start_date_time"),
            F.max("date_time").alias("end_date_time"),
            F.count("*").alias("n_points"),
            F.sum(F.when(is_continuous, F.col("km")).otherwise(0.0)).alias(
                "distance_km"
            ),
        )
    )


def resample(
    points: DataFrame, period_seconds: int = MINUTE, min_gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Resample tracks at a fixed interval, interpolating between fixes but never across a gap.

    Longitude interpolation takes the shortest path, including across the antimeridian.
    """
    epoch_seconds = F.col("second")
    seconds_to_next = F.col("span")
    first_sample = epoch_seconds + F.pmod(-epoch_seconds, F.lit(period_seconds))
    last_second = F.when(
        seconds_to_next < min_gap_seconds, epoch_seconds + seconds_to_next - 1
    ).otherwise(epoch_seconds)
    sample_times = F.sequence(first_sample, last_second, F.lit(period_seconds))
    is_interpolated = F.col("tick") > epoch_seconds

    def interpolate(name: str, delta: Column) -> Column:
        shift = F.when(
            is_interpolated, delta * (F.col("tick") - epoch_seconds) / seconds_to_next
        ).otherwise(0.0)
        return F.col(name) + shift

    delta_lat, delta_lon = (
        F.col(f"next.{name}") - F.col(name) for name in ("latitude", "longitude")
    )
    return (
        _flag_duplicates(build_usable_tracks(points, ORDER_BY_TIME))
        .where(~F.col("repeat"))
        .with_next(*GPS_FIX_COLUMNS)
        .with_columns(second=to_epoch("date_time"))
        .with_columns(span=to_epoch("next.date_time") - epoch_seconds)
        .rows()
        .withColumn(
            "tick", F.explode(F.when(first_sample <= last_second, sample_times))
        )
        .select(
            "activity_id",
            from_epoch("tick").alias("date_time"),
            interpolate("latitude", delta_lat).alias("latitude"),
            interpolate("longitude", _wrap_longitude(delta_lon)).alias("longitude"),
            is_interpolated.alias("interpolated"),
        )
        .withColumn("longitude", _wrap_longitude(F.col("longitude")))
    )


def _flag_duplicates(sorted_tracks: Sequences) -> Sequences:
    is_duplicate = F.col("date_time").eqNullSafe(F.col("time_before"))
    return sorted_tracks.scan(time_before=before("adjacent", "date_time")).with_columns(
        repeat=is_duplicate
    )


def _wrap_longitude(degrees: Column) -> Column:
    return degrees + F.when(degrees > 180, -360).when(degrees < -180, 360).otherwise(0)
