"""Stateful streaming jobs over each activity's points, which must arrive in ID order.

Per-activity state is stored as table rows. These are unioned with the next batch as points with a
null ID, which sort first, and then processed by the batch operators. Unlike a per-key state
function, this stays in the JVM and still spreads a heavily skewed activity across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS, is_valid_point
from waytrace.functions.times import seconds_between
from waytrace.operators.cleaning import point_statuses, get_unusable_points
from waytrace.operators.tracks import ORDER_BY_ID, GPS_FIX_COLUMNS, with_steps_and_rises
from waytrace.primitives.groups import union_all
from waytrace.primitives.sequences import Sequences, before, overall
from waytrace.schema import (
    BIGINT,
    DOUBLE,
    INT,
    QUARANTINED_POINTS,
    STRING,
    TIME,
    TRACKPOINTS,
    Table,
)
from waytrace.sources.scratch import checkpoint
from waytrace.streaming.job import StreamJob
from waytrace.streaming.tables import BatchChanges, KeyedTable

ACCEPTED = "accepted"

_BY_ACTIVITY = Table.of("by_activity", activity_id=BIGINT).partitioned(
    "activity_id", "range"
)
ACTIVITY_TOTALS = KeyedTable(
    _BY_ACTIVITY.extended(
        "activity_totals",
        n_points=BIGINT,
        distance_km=DOUBLE,
        altitude_gain=BIGINT,
        date_time=TIME,
        latitude=DOUBLE,
        longitude=DOUBLE,
        altitude=INT,
    ),
    key=("activity_id",),
)
LAST_TIMESTAMPS = KeyedTable(
    _BY_ACTIVITY.extended("last_times", point_id=BIGINT, date_time=TIME),
    key=("activity_id",),
)
RECENT_FIXES = KeyedTable(
    _BY_ACTIVITY.extended(
        "recent_fixes", date_time=TIME, latitude=DOUBLE, longitude=DOUBLE
    ),
    key=("activity_id", *GPS_FIX_COLUMNS),
)
GAP_ALERTS = Table.of(
    "gap_alerts",
    point_id=BIGINT,
    activity_id=BIGINT,
    previous_id=BIGINT,
    gap_seconds=BIGINT,
    kind=STRING,
)


class ActivityTotals(StreamJob):
    """Maintain running totals of point count, distance and altitude gain for each activity."""

    reads = TRACKPOINTS

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        def running_total(total_col: str, delta_col: str) -> Column:
            return F.sum(F.coalesce(total_col, delta_col, F.lit(0))).alias(total_col)

        def last_non_null(col_name: str) -> Column:
            return F.max(F.when(F.isnotnull(col_name), F.struct("id", col_name)))[
                col_name
            ]

        points = batch.where(F.isnotnull("activity_id")).withColumn(
            "n_points", F.lit(1)
        )
        state = ACTIVITY_TOTALS.read(self.store, among=_get_activity_ids(points))
        totals = (
            with_steps_and_rises(_build_sequences_with_state(state, points))
            .rows()
            .groupBy("activity_id")
            .agg(
                F.sum("n_points").alias("n_points"),
                running_total("distance_km", "km"),
                running_total("altitude_gain", "rise"),
                last_non_null("fix").alias("fix"),
                last_non_null("known").cast("int").alias("altitude"),
            )
        )
        changes.upsert(ACTIVITY_TOTALS, totals.select("*", "fix.*"))

    def result(self) -> DataFrame:
        return ACTIVITY_TOTALS.read(self.store).drop(*GPS_FIX_COLUMNS, "altitude")


class GapAlerts(StreamJob):
    """Emit an alert when an activity's timestamp jumps forward or back by six minutes or more."""

    reads = TRACKPOINTS

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        points = batch.selectExpr(
            "id", "activity_id", "id AS point_id", "date_time"
        ).dropna()
        state = LAST_TIMESTAMPS.read(self.store, among=_get_activity_ids(points))
        delta_seconds = seconds_between("previous.date_time", "date_time")
        alerts = (
            _build_sequences_with_state(state, points)
            .with_previous("point_id", "date_time")
            .rows()
            .where(F.abs(delta_seconds) >= GAP_SECONDS)
            .select(
                "point_id",
                "activity_id",
                F.col("previous.point_id").alias("previous_id"),
                delta_seconds.alias("gap_seconds"),
                F.when(delta_seconds > 0, "gap").otherwise("reversal").alias("kind"),
            )
        )
        last_timestamps = points.groupBy("activity_id").agg(
            F.max("id").alias("point_id"),
            F.max_by("date_time", "id").alias("date_time"),
        )
        changes.append(GAP_ALERTS, alerts)
        changes.upsert(LAST_TIMESTAMPS, last_timestamps)

    def result(self) -> DataFrame:
        return self.store.read_or_empty(GAP_ALERTS)


class ValidatePoints(StreamJob):
    """Append valid points to the point table and quarantine unusable, late and duplicate ones.

    A point is ``late`` if it is at least six minutes behind an earlier-arriving point of the same
    activity. Otherwise it is a ``repeat`` if an earlier point has the same timestamp and position.
    State only needs each activity's last six minutes of GPS fixes, as any older duplicate is late.
    """

    reads = TRACKPOINTS

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        points = batch.where(is_valid_point())
        state = RECENT_FIXES.read(self.store, among=_get_activity_ids(points))
        status = (
            F.when(seconds_between("date_time", "latest_before") >= GAP_SECONDS, "late")
            .when(F.col("previous") == F.struct(*GPS_FIX_COLUMNS), "repeat")
            .otherwise(ACCEPTED)
        )
        classified = checkpoint(
            _build_sequences_with_state(state, points)
            .scan(
                latest_before=before("max", "date_time"),
                latest=overall("max", "date_time"),
            )
            .reordered([*GPS_FIX_COLUMNS, "id"])
            .with_previous(*GPS_FIX_COLUMNS)
            .with_columns(status=status)
            .with_columns(recent=seconds_between("date_time", "latest") < GAP_SECONDS)
            .rows()
            .select(*QUARANTINED_POINTS.columns, "recent")
        )
        new_points = classified.where(F.isnotnull("id"))
        is_accepted = F.col("status") == ACCEPTED
        batch_with_status = new_points.drop("recent").union(get_unusable_points(batch))
        accepted, quarantined = self.store.stage_split(
            QUARANTINED_POINTS, batch_with_status, is_accepted
        )
        changes.append(TRACKPOINTS, accepted)
        changes.append(QUARANTINED_POINTS, quarantined)
        expired = classified.where(F.isnull("id") & ~F.col("recent"))
        changes.upsert(
            RECENT_FIXES,
            new_points.where(is_accepted & F.col("recent")),
            replacing=expired,
        )

    def result(self) -> DataFrame:
        accepted, quarantined = map(
            self.store.read_or_empty, (TRACKPOINTS, QUARANTINED_POINTS)
        )
        return point_statuses(accepted, quarantined, ACCEPTED)


def _get_activity_ids(points: DataFrame) -> DataFrame:
    return points.select("activity_id").distinct()


def _build_sequences_with_state(state: DataFrame, points: DataFrame) -> Sequences:
    """Build a sequence per activity, with its state rows followed by its new points."""
    point_counts = points.groupBy("activity_id").count()
    return Sequences.of(
        union_all([points, state]), ["activity_id"], ORDER_BY_ID, point_counts
    )
