"""Per-user sessionization of points that may arrive out of order.

Spark's session windows require a watermark, which would drop late uploads, and merge each user in
one task. Instead, each batch is aggregated into time spans and merged with nearby stored sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS
from waytrace.functions.times import seconds_between, to_epoch
from waytrace.operators.tracks import with_user_id
from waytrace.primitives.groups import union_all
from waytrace.primitives.sequences import Sequences, before, up_to
from waytrace.schema import BIGINT, STRING, TIME, TRACKPOINTS, Table
from waytrace.sources.scratch import checkpoint
from waytrace.streaming.job import StreamJob
from waytrace.streaming.tables import BatchChanges, KeyedTable, get_value_range

_SESSION_BASE = Table.of(
    "spans", user_id=STRING, session_start=TIME, session_end=TIME, n_points=BIGINT
).partitioned("session_start", "days")

SESSIONS = KeyedTable(
    _SESSION_BASE.extended("sessions", n_activities=BIGINT),
    key=("user_id", "session_start"),
)

# One row per session and activity, so activity counts stay exact when sessions are merged.
SESSION_ACTIVITIES = KeyedTable(
    _SESSION_BASE.extended("session_shares", activity_id=BIGINT),
    key=(*SESSIONS.key, "activity_id"),
)


class RecordingSessions(StreamJob):
    """Group each user's points into sessions that end after six minutes without a GPS fix."""

    reads = TRACKPOINTS

    def __init__(self, spark: SparkSession, target: str, activities: DataFrame):
        super().__init__(spark, target)
        self._activities = activities

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        new_spans = checkpoint(self._spans(batch))
        stored_spans = checkpoint(
            SESSION_ACTIVITIES.read(self.store, among=self._sessions_near(new_spans))
        )
        spans = union_all([new_spans, stored_spans.withColumn("stored", F.lit(True))])
        session_activities = checkpoint(_merge(spans))
        sessions = session_activities.groupBy(*SESSIONS.key).agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_points").alias("n_points"),
            F.count("*").alias("n_activities"),
        )
        changes.upsert(SESSION_ACTIVITIES, session_activities, replacing=stored_spans)
        stale_sessions = stored_spans.groupBy(*SESSIONS.key).agg(
            F.max("session_end").alias("session_end")
        )
        changes.upsert(SESSIONS, sessions, replacing=stale_sessions)

    def result(self) -> DataFrame:
        return SESSIONS.read(self.store)

    def _spans(self, points: DataFrame) -> DataFrame:
        """Aggregate by activity and ``GAP_SECONDS`` bucket, whose points always share a session."""
        spans = (
            points.where(F.isnotnull("date_time"))
            .groupBy("activity_id", F.floor(to_epoch("date_time") / GAP_SECONDS))
            .agg(
                F.min("date_time").alias("session_start"),
                F.max("date_time").alias("session_end"),
                F.count("*").alias("n_points"),
            )
        )
        return with_user_id(spans, self._activities).select(
            SESSION_ACTIVITIES.table.columns
        )

    def _sessions_near(self, new_spans: DataFrame) -> DataFrame:
        """Return keys of stored sessions within ``GAP_SECONDS`` of each user's batch time range."""
        user_ranges = new_spans.groupBy("user_id").agg(
            F.min("session_start").alias("earliest"),
            F.max("session_end").alias("latest"),
        )
        start = F.col("session_start")
        end = F.col("session_end")
        gap = F.expr(f"INTERVAL {GAP_SECONDS} SECONDS")
        earliest, latest = get_value_range(new_spans, start - gap, end + gap)
        return (
            SESSIONS.read(self.store, among=user_ranges.select("user_id"))
            .where((start <= latest) & (end >= earliest))
            .join(user_ranges, "user_id")
            .where(seconds_between("session_end", "earliest") < GAP_SECONDS)
            .where(seconds_between("latest", "session_start") < GAP_SECONDS)
            .select(*SESSIONS.key)
        )


def _merge(spans: DataFrame) -> DataFrame:
    """Merge each user's spans into sessions, and return one row per session and activity."""
    continues_session = seconds_between("recorded_until", "session_start") < GAP_SECONDS
    new_session_start = F.when(
        ~continues_session.eqNullSafe(True), F.col("session_start")
    )
    return (
        Sequences.of(spans, ["user_id"], ["session_start", "activity_id", "stored"])
        .scan(recorded_until=before("max", "session_end"))
        .scan(opened_at=up_to("max", new_session_start))
        .rows()
        .groupBy("user_id", F.col("opened_at").alias("session_start"), "activity_id")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_points").alias("n_points"),
        )
    )
