"""Jobs that inspect and repair the store at ``source``.

A repair runs in place if ``target`` equals ``source``. With a different target, it writes the
repaired tables there and leaves the source unchanged. Without a target, it is a dry run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.operators import ingest, maintenance, parsing, quality, reexports
from waytrace.operators.track_files import MAX_POINTS
from waytrace.primitives.groups import union_all
from waytrace.primitives.sizing import broadcast_if_small
from waytrace.schema import (
    ACTIVITIES,
    CORE_TABLES,
    PURGE_REQUESTS,
    QUARANTINED_POINTS,
    REJECTS,
    TRACKPOINTS,
    Table,
)
from waytrace.sources import partitions
from waytrace.sources.delivery import Delivery
from waytrace.sources.ids import LastIds
from waytrace.sources.scratch import checkpoint
from waytrace.sources.store import TableStore, read_tables


def describe_tables(spark: SparkSession, source: str) -> DataFrame:
    """List the store's tables with their columns and types."""
    store = TableStore(spark, source)
    columns = [
        (name, field.name, field.dataType.simpleString())
        for name in store.table_names()
        for field in store.describe(name).schema
    ]
    return spark.createDataFrame(
        columns, "table_name string, column_name string, data_type string"
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read all rows of one table."""
    store = TableStore(spark, source)
    return store.read(store.describe(table))


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Register each table as a temporary view of the same name and run a SQL query."""
    store = TableStore(spark, source)
    for name in store.table_names():
        store.read(store.describe(name)).createOrReplaceTempView(name)
    return spark.sql(statement)


def drop_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Drop a table from the store and describe the remaining tables."""
    TableStore(spark, source).drop(table)
    return describe_tables(spark, source)


def preview_tables(spark: SparkSession, source: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the user, activity and point tables."""
    store = TableStore(spark, source)
    return maintenance.preview(
        {table.name: store.read(table) for table in CORE_TABLES}, n
    )


def user_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count each user's stored activities and points, to reconcile two stores or two versions."""
    return maintenance.user_inventory(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def audit_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count primary key and foreign key violations."""
    return maintenance.audit_keys(*read_tables(spark, source, *CORE_TABLES))


def audit_activity_bounds(
    spark: SparkSession, source: str, max_points: int = MAX_POINTS
) -> DataFrame:
    """Validate each activity's time bounds and point count against its stored points."""
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    return maintenance.audit_activity_bounds(*tables, max_points)


def recording_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count GPS logger errors per user to assess recording quality."""
    return quality.summarise_recording_quality(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def mode_plausibility(spark: SparkSession, source: str) -> DataFrame:
    """Check each activity's speeds against the maximum plausible speed for its labelled mode."""
    return quality.check_mode_plausibility(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )


def purge_cascade(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    requests_from: str | None = None,
) -> DataFrame:
    """Delete the users and activities in ``purge_requests``, cascading to dependent rows.

    Only partitions containing deleted rows are rewritten.
    """
    store = TableStore.for_change(spark, source, target)
    requests = TableStore(spark, requests_from or source).read(PURGE_REQUESTS)
    return _purge(
        store, maintenance.resolve_purge_targets(store.read(ACTIVITIES), requests)
    )


def replace_reexported_tracks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tracks_from: str | None = None,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Replace the points of stored activities with those from a delivery's re-exported files.

    Invalid exports are logged to ``rejects`` and skipped. Only partitions with changed activities
    are rewritten. Returns the outcome and new state of each activity whose file was delivered.
    """
    store = TableStore.for_change(spark, source, target)
    lines = Delivery(spark, tracks_from or source).track_lines()
    comparison = reexports.compare_reexports(
        lines, store.read(ACTIVITIES), store.read(TRACKPOINTS), max_points
    )
    changed_keys = comparison.changed.selectExpr("activity_id", "activity_id AS id")
    affected_parts = {
        t: partitions.get_candidate_parts(store, t, changed_keys)
        for t in (ACTIVITIES, TRACKPOINTS)
    }
    affected_dfs = [
        store.read_parts(table, parts) for table, parts in affected_parts.items()
    ]
    tables = reexports.replaced(
        *affected_dfs, comparison.changed, LastIds.of(store).point
    )
    tables[REJECTS] = ingest.not_among(
        store.read_or_empty(REJECTS), comparison.rejects, REJECTS.columns
    )
    store.commit(append=_apply_table_layouts(store, tables), retire=affected_parts)
    return reexports.report(
        comparison.outcomes, store.read(ACTIVITIES), store.read(TRACKPOINTS)
    )


def remove_reloaded_activities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate activities whose source file was loaded more than once."""
    store = TableStore.for_change(spark, source, target)
    duplicates = checkpoint(
        maintenance.find_duplicate_activities(
            store.read(ACTIVITIES), store.read(TRACKPOINTS)
        )
    )
    duplicate_keys = broadcast_if_small(
        duplicates.selectExpr("activity_id", "false AS requested"), duplicates.count()
    )
    _purge(
        store,
        {
            ACTIVITIES: duplicate_keys.toDF("id", "requested"),
            TRACKPOINTS: duplicate_keys,
        },
    )
    return duplicates


def backfill_modes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    labels_from: str | None = None,
) -> DataFrame:
    """Backfill missing activity modes from late-arriving labels.

    Only partitions containing updated activities are rewritten.
    """
    store = TableStore.for_change(spark, source, target)
    labels = parsing.sound_labels(Delivery(spark, labels_from or source).label_lines())
    full_backfill = partition_backfill = maintenance.backfill_modes(
        store.read(ACTIVITIES), labels
    )
    affected_parts = partitions.get_candidate_parts(
        store, ACTIVITIES, full_backfill.log.where("updated")
    )
    if affected_parts != store.paths(ACTIVITIES.name):
        partition_backfill = maintenance.backfill_modes(
            store.read_parts(ACTIVITIES, affected_parts), labels
        )
    store.commit(
        append=_apply_table_layouts(store, partition_backfill.tables),
        retire={ACTIVITIES: affected_parts},
    )
    return full_backfill.log


def compact_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact activities and points into one sorted partition per activity id range.

    This limits the files that later purges and replacements rewrite. Other tables fragmented by
    loads or streams are merged into one part each. Returns ``n_rows`` per table and ``key_range``.
    """
    store = TableStore.for_change(spark, source, target)
    partitioned_tables = [ACTIVITIES, TRACKPOINTS, QUARANTINED_POINTS]
    tables = {
        t: partitions.repartition_for_write(store.read(t), t)
        for t in partitioned_tables
        if store.has(t)
    }
    for name in set(store.table_names()) - {table.name for table in partitioned_tables}:
        if len(paths := store.paths(name)) > 1 and not any(
            map(partitions.name_of, paths)
        ):
            table = store.describe(name)
            tables[table] = store.read(table).orderBy(table.columns)
    store.commit(replace=tables)
    return union_all(
        store.read_or_empty(table)
        .groupBy(
            F.lit(table.name).alias("table_name"),
            partitions.get_partition_spec(spark, table)[1].alias("key_range"),
        )
        .agg(F.count("*").alias("n_rows"))
        for table in partitioned_tables
    )


def _purge(store: TableStore, targets: Mapping[Table, DataFrame]) -> DataFrame:
    """Delete the target rows by rewriting the affected partitions, and return the deletion log."""
    affected_parts = {
        table: partitions.find_matching_parts(store, table, keys, keys.columns[:1])
        for table, keys in targets.items()
        if table in CORE_TABLES or store.has(table)
    }
    affected_dfs = {
        table: store.read_parts(table, parts) for table, parts in affected_parts.items()
    }
    result = maintenance.purge(affected_dfs, targets)
    remaining_dfs = {
        table: result.tables[table] for table, parts in affected_parts.items() if parts
    }
    store.commit(
        append=_apply_table_layouts(store, remaining_dfs), retire=affected_parts
    )
    return result.log


def _apply_table_layouts(
    store: TableStore, tables: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    return {
        table: partitions.partition_if_large(store, table, df)
        for table, df in tables.items()
    }
