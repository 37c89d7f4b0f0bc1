"""Jobs that compute travel statistics from the store at ``source``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waytrace.operators import distances, trips
from waytrace.schema import ACTIVITIES, CORE_TABLES, TRACKPOINTS
from waytrace.sources.outputs import save_result
from waytrace.sources.store import read_tables


def yearly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the number of activities, active users and recorded hours per year."""
    return trips.compute_yearly_totals(*read_tables(spark, source, ACTIVITIES))


def distance_by_user_mode_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute the total distance per user, transport mode and year."""
    return distances.by_user_mode_year(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def activity_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save per-activity distance, duration, speeds and ascent to ``<target>/activity_summary``."""
    summary = trips.activity_summary(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )
    return save_result(summary, target, "activity_summary")


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each user's activity count, active days, longest streak, distance and top mode."""
    return trips.build_user_profiles(*read_tables(spark, source, *CORE_TABLES))


def mobility_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's radius of gyration and location entropy."""
    return trips.compute_mobility_metrics(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def monthly_mode_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each transport mode's share of trips and distance per month."""
    return trips.compute_monthly_mode_share(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def weekly_rhythm(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate recorded time by transport mode and hour of the week."""
    return trips.aggregate_by_hour_of_week(*read_tables(spark, source, ACTIVITIES))


def mode_transfers(
    spark: SparkSession, source: str, max_wait_seconds: int = 1800
) -> DataFrame:
    """Compute the transfer count and mean wait time for each pair of transport modes."""
    return trips.count_mode_transfers(
        *read_tables(spark, source, ACTIVITIES), max_wait_seconds
    )


def overlapping_activities(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each user's recorded time is double-counted by overlapping activities."""
    return trips.summarise_activity_overlaps(*read_tables(spark, source, ACTIVITIES))
