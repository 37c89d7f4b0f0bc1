"""Test TableStore and the maintenance jobs that rewrite its tables."""

from types import SimpleNamespace

import pytest

from tests.datasets import write_tables
from tests.support import assert_matches_sql, get_executed_plan, rows
from waytrace.operators import trips
from waytrace.plans import maintenance, tracks, trips_sql
from waytrace.schema import (
    ACTIVITIES,
    CORE_TABLES,
    QUARANTINED_POINTS,
    STRING,
    TRACKPOINTS,
    USERS,
    SchemaMismatch,
    Table,
)
from waytrace.sources import scratch
from waytrace.sources.catalog import save_bucketed
from waytrace.sources.store import ConcurrentChange, MissingTable, TableStore


def users(spark, user_id):
    return spark.sql(f"SELECT '{user_id}' AS id, true AS has_label")


def test_create_append_replace_and_drop(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/a [store]")
    store.create(USERS)
    assert store.read(USERS).schema == USERS.schema and store.read(USERS).isEmpty()
    store.commit(append={USERS: users(spark, "1")})
    store.create(USERS, ACTIVITIES)
    store.commit(append={USERS: users(spark, "2")})
    assert rows(TableStore(spark, store.root).read(USERS), "id") == [("1",), ("2",)]

    previous_version = store.version
    store.commit(replace={USERS: users(spark, "3")})
    assert rows(maintenance.read_table(spark, store.root, "users"), "id") == [("3",)]
    assert TableStore(spark, store.root, previous_version).read(USERS).count() == 2
    assert len(store.unused_parts()) == 2

    remaining_df = maintenance.drop_table(spark, store.root, "activities")
    assert rows(remaining_df) == [
        ("users", "has_label", "boolean"),
        ("users", "id", "string"),
    ]
    with pytest.raises(MissingTable):
        TableStore(spark, store.root).read(ACTIVITIES)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.commit(append={USERS: users(spark, "1")})
    with pytest.raises(ConcurrentChange):
        second.commit(append={USERS: users(spark, "2")})
    assert rows(TableStore(spark, str(tmp_path)).read(USERS), "id") == [("1",)]


@pytest.mark.parametrize(
    "columns, error",
    [
        ("'1' AS id", "has columns"),
        ("'1' AS id, true AS has_label, 1 AS age", "has columns"),
        ("1 AS id, true AS has_label", "is string, not int"),
        ("string(NULL) AS id, true AS has_label", "must not be null"),
    ],
)
def test_schema_violation_aborts_entire_commit(spark, tmp_path, columns, error):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(Exception, match=error):
        store.commit(
            {ACTIVITIES: ACTIVITIES.empty(spark), USERS: spark.sql(f"SELECT {columns}")}
        )
    assert TableStore(spark, str(tmp_path)).table_names() == []


def test_append_with_different_schema_is_rejected(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.create(USERS)
    with pytest.raises(SchemaMismatch):
        store.commit(
            append={Table.of("users", id=STRING): users(spark, "1").select("id")}
        )


def test_preview_shows_lowest_ids_and_includes_null_fields(spark, tmp_path):
    source = write_tables(
        tmp_path,
        users=[("9", None), ("10", None), ("010", True)],
        activities=[(activity_id, *[None] * 5) for activity_id in (10, 9, 11)],
    )
    preview = rows(maintenance.preview_tables(spark, source, n=2))
    assert [row[:3] for row in preview] == [
        ("activities", 1, "9"),
        ("activities", 2, "10"),
        ("users", 1, "010"),
        ("users", 2, "10"),
    ]
    assert preview[-1][3] == '{"id":"10","has_label":null}'


def test_purge_removes_exactly_the_logged_rows(spark, awkward, tmp_path):
    log = set(
        rows(
            maintenance.purge_cascade(spark, awkward, str(tmp_path)), "table_name", "id"
        )
    )
    before = TableStore(spark, awkward)
    after = TableStore(spark, str(tmp_path))
    for table in CORE_TABLES:
        expected = [
            row
            for row in rows(before.read(table))
            if (table.name, str(row[0])) not in log
        ]
        assert (
            rows(after.read(table)) == expected
            and len(expected) < before.read(table).count()
        )
    assert maintenance.purge_cascade(spark, after.root, after.root).isEmpty()


def test_purge_cascades_to_quarantine_and_lists_all_unused_files(spark, tmp_path):
    root = write_tables(
        tmp_path,
        users=[("1", None), ("2", None)],
        activities=[(n, str(n), *[None] * 4) for n in (1, 2)],
        trackpoints=[(n, n, *[None] * 4) for n in (1, 2)],
        purge_requests=[(1, "1", None, None)],
    )
    tracks.clean_trackpoints(spark, root, root)
    maintenance.purge_cascade(spark, root, root)
    store = TableStore(spark, root)
    assert rows(store.read(QUARANTINED_POINTS), "activity_id") == [(2,)]
    top_level_paths = [path for path in store.unused_parts() if "/parts/" not in path]
    assert top_level_paths == sorted(
        f"{store.root}/{table.name}.parquet" for table in CORE_TABLES
    )


def test_writing_to_new_target_creates_deep_copy(spark, awkward, tmp_path):
    maintenance.backfill_modes(spark, awkward, str(tmp_path))
    copy = TableStore(spark, str(tmp_path))
    assert all(
        path.startswith(copy.root) for n in copy.table_names() for path in copy.paths(n)
    )
    assert rows(copy.read(TRACKPOINTS)) == rows(
        TableStore(spark, awkward).read(TRACKPOINTS)
    )
    assert copy.unused_parts() == []


def test_compaction_produces_one_sorted_part(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.create(*CORE_TABLES)
    for user_id in "312":
        store.commit(append={USERS: users(spark, user_id)})
    assert maintenance.compact_store(spark, store.root, store.root).isEmpty()
    assert (
        len(store.paths("users")) == 3
        and len(TableStore(spark, store.root).paths("users")) == 1
    )
    assert [row.id for row in TableStore(spark, store.root).read(USERS).collect()] == [
        "1",
        "2",
        "3",
    ]


def test_removing_reloaded_activities_cascades_to_trackpoints(spark, sample, tmp_path):
    log = maintenance.remove_reloaded_activities(spark, sample, str(tmp_path)).collect()
    before = TableStore(spark, sample)
    after = TableStore(spark, str(tmp_path))
    n_deleted = [
        before.read(t).count() - after.read(t).count()
        for t in (ACTIVITIES, TRACKPOINTS)
    ]
    assert (
        n_deleted == [len(log), sum(row.n_points for row in log)] and min(n_deleted) > 0
    )
    assert maintenance.remove_reloaded_activities(spark, after.root).isEmpty()


def test_backfill_changes_only_missing_modes(spark, sample, tmp_path):
    log_df = maintenance.backfill_modes(spark, sample, str(tmp_path))
    before_df, after_df = (
        TableStore(spark, root).read(ACTIVITIES) for root in (sample, str(tmp_path))
    )
    assert rows(after_df.drop("transportation_mode")) == rows(
        before_df.drop("transportation_mode")
    )
    assert rows(after_df, "id", "transportation_mode") == rows(log_df.drop("updated"))
    assert maintenance.backfill_modes(spark, str(tmp_path)).where("updated").isEmpty()


def test_cleaning_keeps_or_quarantines_every_point_unchanged(spark, awkward, tmp_path):
    tracks.clean_trackpoints(spark, awkward, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    combined_df = store.read(TRACKPOINTS).union(
        store.read(QUARANTINED_POINTS).drop("status")
    )
    assert rows(combined_df) == rows(TableStore(spark, awkward).read(TRACKPOINTS))


def test_run_sql_can_query_store_tables(spark, sample):
    count_df = maintenance.run_sql(spark, sample, "SELECT count(*) FROM activities")
    assert rows(count_df) == [(TableStore(spark, sample).read(ACTIVITIES).count(),)]


def test_bucketed_tables_are_summarised_without_a_shuffle(
    spark, sample, tmp_path, no_broadcasts
):
    tables = save_bucketed(
        TableStore(spark, sample), str(tmp_path), "bucketed", n_buckets=4
    )
    summary_df = trips.activity_summary(*tables)
    assert "Exchange" not in get_executed_plan(summary_df)
    assert_matches_sql(summary_df, sample, trips_sql.ACTIVITY_SUMMARY)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
