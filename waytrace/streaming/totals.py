"""Streaming aggregations whose results are independent of row arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, duration_seconds, is_valid_point, mode
from waytrace.functions.times import HOUR, from_epoch, to_epoch, whole_hours
from waytrace.operators.places import PlaceIndex
from waytrace.operators.tracks import POSITION_COLUMNS, with_user_id
from waytrace.schema import (
    ACTIVITIES,
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIME,
    TRACKPOINTS,
    Table,
)
from waytrace.sources.scratch import checkpoint
from waytrace.streaming.job import StreamJob
from waytrace.streaming.tables import BatchChanges, KeyedTable

MODE_TOTALS = KeyedTable(
    Table.of(
        "mode_totals",
        user_id=STRING,
        year=INT,
        transportation_mode=STRING,
        activity_count=BIGINT,
        total_hours=BIGINT,
    ).partitioned("year", "value"),
    key=("user_id", "year", MODE),
)
LATEST_POSITIONS = KeyedTable(
    Table.of(
        "latest_positions",
        user_id=STRING,
        point_id=BIGINT,
        activity_id=BIGINT,
        date_time=TIME,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ).partitioned("user_id", "hash"),
    key=("user_id",),
)
_BY_PLACE_HOUR = Table.of("hours", place_id=BIGINT, window_start=TIME).partitioned(
    "window_start", "days"
)
PLACE_PRESENCE = KeyedTable(
    _BY_PLACE_HOUR.extended("place_presence", n_points=BIGINT, n_users=BIGINT),
    key=("place_id", "window_start"),
)
PLACE_VISITORS = KeyedTable(
    _BY_PLACE_HOUR.extended("place_visitors", user_id=STRING),
    key=("place_id", "window_start", "user_id"),
)


class ModeTotals(StreamJob):
    """Maintain activity counts and total whole hours per user, start year and transportation mode."""

    reads = ACTIVITIES
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        hours = F.coalesce(whole_hours(duration_seconds()), F.lit(0))
        return stream.groupBy(
            "user_id", F.year("start_date_time").alias("year"), mode()
        ).agg(F.count("*").alias("activity_count"), F.sum(hours).alias("total_hours"))

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        changes.upsert(MODE_TOTALS, batch)

    def result(self) -> DataFrame:
        return MODE_TOTALS.read(self.store)


class LatestPositions(StreamJob):
    """Maintain each user's latest position; late-arriving data never overwrites a newer position."""

    reads = TRACKPOINTS

    def __init__(self, spark: SparkSession, target: str, activities: DataFrame):
        super().__init__(spark, target)
        self._activities = activities

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        position = F.struct("date_time", "point_id", "activity_id", *POSITION_COLUMNS)
        points = batch.where(is_valid_point()).withColumnRenamed("id", "point_id")
        latest_per_activity = points.groupBy("activity_id").agg(
            F.max(position).alias("fix")
        )
        user_positions = with_user_id(latest_per_activity, self._activities)
        latest_per_user = checkpoint(
            user_positions.groupBy("user_id").agg(F.max("fix").alias("fix"))
        )
        stored = LATEST_POSITIONS.read(
            self.store, among=latest_per_user.select("user_id")
        )
        updates = latest_per_user.join(
            stored.select("user_id", position.alias("old")), "user_id", "left"
        ).where("old IS NULL OR fix > old")
        changes.upsert(LATEST_POSITIONS, updates.select("user_id", "fix.*"))

    def result(self) -> DataFrame:
        return LATEST_POSITIONS.read(self.store)


class PlacePresence(StreamJob):
    """Maintain point counts and exact distinct visitor counts per place and hourly tumbling window.

    Deduplication state is stored as one row per visitor rather than a set per hour, so that a
    high-traffic place does not accumulate large per-key state.
    """

    reads = TRACKPOINTS

    def __init__(
        self, spark: SparkSession, target: str, activities: DataFrame, places: DataFrame
    ):
        super().__init__(spark, target)
        self._activities = activities
        self._places = PlaceIndex(places)

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        presence_key = list(PLACE_PRESENCE.key)
        visitor_key = list(PLACE_VISITORS.key)
        window_start = from_epoch(F.floor(to_epoch("date_time") / HOUR) * HOUR)
        visits = (
            self._places.locate(batch.where(F.isnotnull("date_time")))
            .groupBy("place_id", window_start.alias("window_start"), "activity_id")
            .count()
        )
        visitors = checkpoint(
            with_user_id(visits, self._activities)
            .groupBy(visitor_key)
            .agg(F.sum("count").alias("n_points"))
        )
        existing_visitors = PLACE_VISITORS.read(
            self.store, among=visitors.select(visitor_key)
        )
        new_visitors = visitors.join(existing_visitors, visitor_key, "left_anti")
        totals = (
            PLACE_PRESENCE.read(
                self.store, among=visitors.select(presence_key).distinct()
            )
            .union(visitors.select(*presence_key, "n_points", F.lit(0)))
            .union(new_visitors.select(*presence_key, F.lit(0), F.lit(1)))
            .groupBy(presence_key)
            .agg(F.sum("n_points").alias("n_points"), F.sum("n_users").alias("n_users"))
        )
        changes.upsert(PLACE_VISITORS, visitors)
        changes.upsert(PLACE_PRESENCE, totals)

    def result(self) -> DataFrame:
        return PLACE_PRESENCE.read(self.store)
