"""Jobs that run the standard analyses on the store at ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waytrace.functions.conventions import GAP_SECONDS
from waytrace.operators import questions
from waytrace.schema import ACTIVITIES, CORE_TABLES, TRACKPOINTS, USERS
from waytrace.sources.outputs import save_result
from waytrace.sources.store import read_tables


def analysis_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all twelve standard analyses and save the results as ``<target>/report``."""
    report_df = questions.report(*read_tables(spark, source, *CORE_TABLES))
    return save_result(report_df, target, "report")


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored users, activities and points."""
    return questions.table_counts(*read_tables(spark, source, *CORE_TABLES))


def mean_activities_per_user(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean activity count per user, including users with no activities."""
    return questions.mean_activities_per_user(
        *read_tables(spark, source, USERS, ACTIVITIES)
    )


def most_active_users(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` users by activity count."""
    return questions.most_active_users(*read_tables(spark, source, ACTIVITIES), k)


def users_by_mode(spark: SparkSession, source: str, mode: str = "taxi") -> DataFrame:
    """List the users who have travelled by the given transport mode."""
    return questions.users_by_mode(*read_tables(spark, source, ACTIVITIES), mode)


def mode_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count activities per transport mode."""
    return questions.mode_counts(*read_tables(spark, source, ACTIVITIES))


def top_years_by_count(spark: SparkSession, source: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` years by number of activities started."""
    return questions.top_years_by_count(*read_tables(spark, source, ACTIVITIES), k)


def top_years_by_hours(
    spark: SparkSession, source: str, k: int = 1, exact: bool = False
) -> DataFrame:
    """Return the top ``k`` years by recorded hours."""
    return questions.top_years_by_hours(
        *read_tables(spark, source, ACTIVITIES), k, exact
    )


def top_years_by_exact_hours(spark: SparkSession, source: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` years by recorded time, without truncating durations to whole hours."""
    return top_years_by_hours(spark, source, k, exact=True)


def path_distance(
    spark: SparkSession,
    source: str,
    user_id: str = "112",
    mode: str = "walk",
    year: int = 2008,
    bridge_activities: bool = True,
) -> DataFrame:
    """Compute the total distance travelled for the given user, transport mode and year."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return questions.path_distance(*tables, user_id, mode, year, bridge_activities)


def path_distance_within_activities(
    spark: SparkSession,
    source: str,
    user_id: str = "112",
    mode: str = "walk",
    year: int = 2008,
) -> DataFrame:
    """Compute ``path_distance``, excluding the distance between consecutive activities."""
    return path_distance(spark, source, user_id, mode, year, bridge_activities=False)


def altitude_gain(
    spark: SparkSession, source: str, k: int = 20, unit_scale: float | None = None
) -> DataFrame:
    """Return the top ``k`` users by total altitude gain."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return questions.altitude_gain(*tables, k, unit_scale)


def altitude_gain_in_metres(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` users by altitude gain in metres, for loggers that record feet."""
    return altitude_gain(spark, source, k, unit_scale=questions.METRES_PER_FOOT)


def time_reversals(
    spark: SparkSession, source: str, min_gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count backward timestamp jumps between points with consecutive ids, per user."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return questions.time_reversals(*tables, min_gap_seconds)


def activities_with_gaps(
    spark: SparkSession, source: str, min_gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count activities with a recording gap of at least ``min_gap_seconds``, per user."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return questions.activities_with_gaps(*tables, min_gap_seconds)


def users_in_box(
    spark: SparkSession,
    source: str,
    latitude: float = questions.LANDMARK_LATITUDE,
    longitude: float = questions.LANDMARK_LONGITUDE,
    half_width: float = questions.LANDMARK_HALF_WIDTH,
) -> DataFrame:
    """List the users with a point inside a bounding box centred on a landmark."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return questions.users_in_box(*tables, latitude, longitude, half_width)


def dominant_mode(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's most frequent transport mode."""
    return questions.dominant_mode(*read_tables(spark, source, ACTIVITIES))
