"""Integrity checks and repairs for the stored tables, since files do not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE
from waytrace.operators.labels import with_exact_mode
from waytrace.operators.parsing import TIME_BOUND_COLUMNS, FILE_KEY
from waytrace.operators.track_files import MAX_POINTS
from waytrace.operators.tracks import left_join_activity_metrics
from waytrace.primitives.groups import union_all, with_group_aggregates
from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.schema import ACTIVITIES, QUARANTINED_POINTS, TRACKPOINTS, USERS, Table
from waytrace.sources.scratch import checkpoint


@dataclass(frozen=True)
class RepairResult:
    """The updated contents of the affected tables and a log of the changes."""

    tables: Mapping[Table, DataFrame]
    log: DataFrame


def preview(tables: Mapping[str, DataFrame], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of each table, ordered by id, as JSON strings."""

    def preview_table(name: str, df: DataFrame) -> DataFrame:
        row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        sorted_rows = F.sort_array(
            F.collect_list(F.struct("id", row_json.alias("row_text")))
        )
        return (
            df.orderBy("id")
            .limit(n)
            .agg(sorted_rows.alias("shown"))
            .select(F.posexplode("shown").alias("index", "row"))
            .select(
                F.lit(name).alias("table_name"),
                (F.col("index") + 1).alias("row_no"),
                F.col("row.id").cast("string").alias("id"),
                "row.row_text",
            )
        )

    return union_all(preview_table(name, df) for name, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and exact row, null and distinct counts for each table column."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(column)).alias("n_nulls"),
                F.count_distinct(column).alias("n_distinct"),
            )
            for column, data_type in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def activity_inventory(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return every activity with its stored point count."""
    point_counts = points.groupBy("activity_id").agg(F.count("*").alias("n_points"))
    inventory = left_join_activity_metrics(activities, point_counts).fillna(
        {"n_points": 0}
    )
    return inventory.select(
        F.col("activity_id").alias("id"),
        *FILE_KEY,
        MODE,
        *TIME_BOUND_COLUMNS,
        "n_points",
    )


def user_inventory(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the count and maximum id of each user's activities and points.

    Orphan points are grouped under a null ``user_id``, so the totals match the table row counts.
    """
    point_stats = points.groupBy("activity_id").agg(
        F.count("*").alias("n"), F.max("id").alias("last")
    )
    return (
        activities.join(point_stats, F.col("id") == F.col("activity_id"), "full")
        .groupBy("user_id")
        .agg(
            F.count("id").alias("n_activities"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_points"),
            F.max("id").alias("max_activity_id"),
            F.max("last").alias("max_point_id"),
        )
    )


def audit_keys(users: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``table_name, rule, violations`` for the three primary and two foreign keys."""
    checks = [
        (USERS, _count_primary_key_violations(users)),
        (ACTIVITIES, _count_primary_key_violations(activities)),
        (ACTIVITIES, _count_foreign_key_violations(activities, "user_id", users)),
        (TRACKPOINTS, _count_primary_key_violations(points)),
        (TRACKPOINTS, _count_foreign_key_violations(points, "activity_id", activities)),
    ]
    return union_all(
        violations.withColumn("table_name", F.lit(table.name)).unpivot(
            "table_name", violations.columns, "rule", "violations"
        )
        for table, violations in checks
    )


def audit_activity_bounds(
    activities: DataFrame, points: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return ``activity_id, issue`` for each failed point count or time bounds check."""
    point_stats = points.groupBy("activity_id").agg(
        F.count("*").alias("n_points"),
        F.min_by("date_time", "id").alias("first_time"),
        F.max_by("date_time", "id").alias("last_time"),
    )
    start, end = (F.col(bound) for bound in TIME_BOUND_COLUMNS)
    issue_conditions = {
        "no_points": F.isnull("n_points"),
        "too_many_points": F.col("n_points") > max_points,
        "null_bounds": start.isNull() | end.isNull(),
        "reversed": end < start,
        "start_differs": start != F.col("first_time"),
        "end_differs": end != F.col("last_time"),
    }
    issues = F.array(
        *[F.when(condition, issue) for issue, condition in issue_conditions.items()]
    )
    return (
        left_join_activity_metrics(activities, point_stats)
        .select("activity_id", F.explode(issues).alias("issue"))
        .where(F.isnotnull("issue"))
    )


def resolve_purge_targets(
    activities: DataFrame, requests: DataFrame
) -> dict[Table, DataFrame]:
    """Return the keys to delete from each table, flagging those directly ``requested``.

    Deletes cascade to child rows even if the parent row does not exist.
    """
    user_ids = prepare_lookup_table(requests.select("user_id").dropna().distinct())
    cascaded_activities = activities.join(user_ids, "user_id", "left_semi").select(
        "id", F.lit(False)
    )
    activity_ids = prepare_lookup_table(
        requests.select("activity_id", F.lit(True).alias("requested"))
        .dropna()
        .union(cascaded_activities)
        .groupBy("activity_id")
        .agg(F.max("requested").alias("requested"))
    )
    point_targets = activity_ids.withColumn("requested", F.lit(False))
    return {
        USERS: user_ids.toDF("id").withColumn("requested", F.lit(True)),
        ACTIVITIES: activity_ids.toDF("id", "requested"),
        TRACKPOINTS: point_targets,
        QUARANTINED_POINTS: point_targets,
    }


def purge(
    tables: Mapping[Table, DataFrame], targets: Mapping[Table, DataFrame]
) -> RepairResult:
    """Delete rows matching ``resolve_purge_targets`` from full tables or their affected subsets.

    The log has one row per deleted row, with a ``cause`` of ``requested`` or ``cascade``.
    Quarantined points are also deleted, but are not logged.
    """
    remaining, logs = {}, []
    for table, df in tables.items():
        join_key = targets[table].columns[0]
        remaining[table] = df.join(targets[table], join_key, "left_anti")
        if table != QUARANTINED_POINTS:
            logs.append(df.join(targets[table], join_key).select(_purge_log_row(table)))
    return RepairResult(remaining, union_all(logs))


def find_duplicate_activities(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``activity_id, kept_id, n_points`` for duplicates by user, file, start and end time.

    The activity with the most points is kept and left out of the result; ties go to the lowest id.
    """
    dedup_key = [*FILE_KEY, *TIME_BOUND_COLUMNS]
    inventory = activity_inventory(activities.dropna(subset=dedup_key), points)
    inventory = inventory.withColumnRenamed("id", "activity_id")
    sort_key = F.struct((-F.col("n_points")).alias("missing"), "activity_id")
    ranked = with_group_aggregates(
        checkpoint(inventory), dedup_key, ["activity_id"], kept=(F.min, sort_key)
    )
    id_mapping = ranked.select(
        "activity_id", F.col("kept.activity_id").alias("kept_id"), "n_points"
    )
    return id_mapping.where(F.col("activity_id") != F.col("kept_id"))


def backfill_modes(activities: DataFrame, labels: DataFrame) -> RepairResult:
    """Fill null activity modes from labels that match exactly on user, start and end time.

    The log lists every activity with its resulting mode and an ``updated`` flag.
    """
    merged = checkpoint(
        with_exact_mode(activities, labels, "late_mode").withColumns(
            {
                "updated": F.isnull(MODE) & F.isnotnull("late_mode"),
                MODE: F.coalesce(MODE, "late_mode"),
            }
        )
    )
    tables = {ACTIVITIES: merged.select(ACTIVITIES.columns)}
    return RepairResult(tables, merged.select("id", MODE, "updated"))


def _count_primary_key_violations(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_if(F.isnull("id")).alias("null_key"),
        (F.count("id") - F.count_distinct("id")).alias("duplicate_key"),
    )


def _count_foreign_key_violations(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    unmatched = (
        child_df.groupBy(foreign_key)
        .count()
        .join(parent_df, F.col(foreign_key) == F.col("id"), "left_anti")
    )
    return unmatched.agg(
        count_rows_where(F.isnull(foreign_key)).alias("null_reference"),
        count_rows_where(F.isnotnull(foreign_key)).alias("orphan"),
    )


def _purge_log_row(table: Table) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.col("id").cast("string"),
        F.when(F.col("requested"), "requested").otherwise("cascade").alias("cause"),
    ]
