"""Streaming jobs that monitor the landing directory ``source`` and update tables at ``target``.

Files must be placed in the landing directory atomically. If ``every`` sets a trigger interval,
such as ``"1 minute"``, the job runs until stopped; otherwise it processes the backlog and exits.
Restarting with the same target resumes where it stopped. ``max_files`` limits the number of files
per micro-batch. Activities, places and labels are read as of job startup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waytrace.schema import ACTIVITIES, PLACES, USERS
from waytrace.sources.delivery import Delivery
from waytrace.sources.store import TableStore
from waytrace.streaming.loading import LoadLooseFiles, LoadPackedFiles
from waytrace.streaming.points import ActivityTotals, GapAlerts, ValidatePoints
from waytrace.streaming.sessions import RecordingSessions
from waytrace.streaming.totals import LatestPositions, ModeTotals, PlacePresence


def stream_load_files(
    spark: SparkSession,
    source: str,
    target: str,
    labels_from: str,
    loose: bool = False,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest incoming track files from line tables, or from a directory tree if ``loose`` is set.

    Labels, the id list and the initial users come from the delivery at ``labels_from``.
    """
    users = TableStore(spark, labels_from).read_or_empty(USERS)
    job_class = LoadLooseFiles if loose else LoadPackedFiles
    return job_class(spark, target, Delivery(spark, labels_from), users).run(
        source, every, max_files
    )


def stream_mode_totals(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain running activity counts and hours per user, year and mode."""
    return ModeTotals(spark, target).run(source, every, max_files)


def stream_activity_totals(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update each activity's distance and altitude gain as its points arrive in id order."""
    return ActivityTotals(spark, target).run(source, every, max_files)


def stream_gap_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Emit an alert for each timestamp gap between an activity's incoming points."""
    return GapAlerts(spark, target).run(source, every, max_files)


def stream_screen_points(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Quarantine invalid, late and duplicate points before they reach the point table."""
    return ValidatePoints(spark, target).run(source, every, max_files)


def stream_place_presence(
    spark: SparkSession,
    source: str,
    target: str,
    activities_from: str,
    places_from: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain hourly point and visitor counts for each monitored place."""
    activities = TableStore(spark, activities_from).read(ACTIVITIES)
    places = TableStore(spark, places_from or activities_from).read(PLACES)
    return PlacePresence(spark, target, activities, places).run(
        source, every, max_files
    )


def stream_recording_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    activities_from: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Group each user's incoming points into sessions separated by inactivity gaps."""
    activities = TableStore(spark, activities_from).read(ACTIVITIES)
    return RecordingSessions(spark, target, activities).run(source, every, max_files)


def stream_latest_positions(
    spark: SparkSession,
    source: str,
    target: str,
    activities_from: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain a table of every user's last known position."""
    activities = TableStore(spark, activities_from).read(ACTIVITIES)
    return LatestPositions(spark, target, activities).run(source, every, max_files)
