"""Updates rewrite only the affected partitions. All users and tracks here are synthetic."""

from datetime import timedelta

import pytest

from tests.datasets import HEADER, LABEL_HEADER, label_line, track_line, write_tables
from tests.support import assert_matches_sql, at, rows, settings
from waytrace.plans import maintenance, maintenance_sql, tracks, tracks_sql
from waytrace.schema import (
    ACTIVITIES,
    CORE_TABLES,
    QUARANTINED_POINTS,
    REJECTS,
    TRACKPOINTS,
    USERS,
)
from waytrace.sources import partitions
from waytrace.sources.store import TableStore

pytestmark = pytest.mark.usefixtures("tiny_partitions")

NOON = at("2008-05-01 12:00:00")


def read_core_tables(store):
    return [rows(store.read(table)) for table in CORE_TABLES]


def rewritten_partitions(before, table):
    stale_paths = set(before.paths(table.name)) - set(
        TableStore(before.spark, before.root).paths(table.name)
    )
    return sorted(map(partitions.name_of, stale_paths))


def layout(store, table):
    return sorted(map(partitions.name_of, store.paths(table.name)))


def make_compacted_store(spark, source, base_dir):
    maintenance.compact_store(spark, source, f"{base_dir}/store")
    return TableStore(spark, f"{base_dir}/store")


def test_purging_one_activity_rewrites_only_its_partition(spark, awkward, tmp_path):
    before = make_compacted_store(spark, awkward, tmp_path)
    assert read_core_tables(before) == read_core_tables(TableStore(spark, awkward))
    requests_path = write_tables(
        tmp_path / "asked", purge_requests=[(1, None, 20, NOON), (2, None, 0, NOON)]
    )
    maintenance.purge_cascade(spark, before.root, before.root, requests_path)
    assert rewritten_partitions(before, USERS) == []
    assert rewritten_partitions(before, ACTIVITIES) == ["id.range20.1"]
    assert rewritten_partitions(before, TRACKPOINTS) == ["activity_id.range20.1"]

    after = TableStore(spark, before.root)
    assert rows(after.read(TRACKPOINTS)) == [
        p for p in rows(before.read(TRACKPOINTS)) if p[1] != 20
    ]
    unused = set(map(partitions.name_of, after.unused_parts())) - {""}
    assert unused == {"id.range20.1", "activity_id.range20.1"}
    assert maintenance.purge_cascade(
        spark, after.root, after.root, requests_path
    ).isEmpty()
    assert rewritten_partitions(after, TRACKPOINTS) == []


@pytest.mark.parametrize("keys", [20, 7])
def test_purged_copy_is_independent_of_partition_size(spark, awkward, tmp_path, keys):
    source = make_compacted_store(spark, awkward, tmp_path)
    with settings(spark, {partitions.PARTITION_KEYS: keys}):
        log_df = maintenance.purge_cascade(spark, source.root, f"{tmp_path}/copy")
    assert_matches_sql(log_df, awkward, maintenance_sql.PURGE_CASCADE)
    copy = TableStore(spark, f"{tmp_path}/copy")
    purged_keys = set(rows(log_df, "table_name", "id"))
    for table, source_rows, copied_rows in zip(
        CORE_TABLES, read_core_tables(source), read_core_tables(copy)
    ):
        assert copied_rows == [
            row for row in source_rows if (table.name, str(row[0])) not in purged_keys
        ]
        assert all(path.startswith(copy.root) for path in copy.paths(table.name))


def test_partitioned_cleaning_matches_full_table_sql(spark, awkward, tmp_path):
    store = make_compacted_store(spark, awkward, tmp_path)
    statuses_df = tracks.clean_trackpoints(spark, store.root, store.root)
    assert_matches_sql(statuses_df, awkward, tracks_sql.CLEAN_TRACKPOINTS)


@pytest.fixture
def three_ranges(tmp_path):
    """Activity 25 has a late label and a duplicate point row. Point 50 has no activity."""
    points = [(n, n, 39.0, 116.0, 10, NOON) for n in (1, 25, 25, 41)]
    return write_tables(
        tmp_path / "given",
        activities=[(n, f"{n:03d}", None, NOON, NOON, "a.plt") for n in (1, 25, 41)],
        trackpoints=[*points, (50, *[None] * 5)],
        label_lines=[
            ("025", 1, LABEL_HEADER),
            ("025", 2, label_line(NOON, NOON, "bus")),
        ],
    )


def test_cleaning_rewrites_only_partitions_with_bad_records(
    spark, three_ranges, tmp_path
):
    before = make_compacted_store(spark, three_ranges, tmp_path)
    statuses = [
        (1, "kept"),
        (25, "kept"),
        (25, "repeat"),
        (41, "kept"),
        (50, "unusable"),
    ]
    for expected_partitions in [
        "activity_id.range20.1",
        "activity_id.range20.none",
    ], []:
        result_df = tracks.clean_trackpoints(spark, before.root, before.root)
        assert rows(result_df, "id", "status") == statuses
        assert rewritten_partitions(before, TRACKPOINTS) == expected_partitions
        before = TableStore(spark, before.root)
    assert all(layout(before, TRACKPOINTS) + layout(before, QUARANTINED_POINTS))


def test_backfill_rewrites_one_partition_and_copy_preserves_layout(
    spark, three_ranges, tmp_path
):
    before = make_compacted_store(spark, three_ranges, tmp_path)
    for target in f"{tmp_path}/a copy", before.root:
        maintenance.backfill_modes(spark, before.root, target, three_ranges)
        after = TableStore(spark, target)
        modes = rows(after.read(ACTIVITIES), "id", "transportation_mode")
        assert modes == [(1, None), (25, "bus"), (41, None)]
        assert rows(after.read(TRACKPOINTS)) == rows(before.read(TRACKPOINTS))
        for table in ACTIVITIES, TRACKPOINTS:
            assert layout(after, table) == layout(before, table)
            assert all(path.startswith(after.root) for path in after.paths(table.name))
    assert rewritten_partitions(before, ACTIVITIES) == ["id.range20.1"]


@pytest.fixture
def exports(tmp_path):
    """Activity 1 is unchanged, 25 and its duplicate 26 changed, and other exports are invalid."""
    points = [(39.0, 116.0 + n, 10, NOON + timedelta(minutes=n)) for n in range(3)]
    lines = [track_line(point[3], *point[:3]) for point in points]
    files = {
        "same.plt": [lines[0], lines[2].replace("12:", "25:"), lines[1]],
        "new.plt": [lines[0], lines[2]],
        "broken.plt": [lines[0], "junk", lines[1]],
        "empty.plt": [],
        "unknown.plt": [],
    }
    file_names = {
        1: "same.plt",
        25: "new.plt",
        26: "new.plt",
        41: "broken.plt",
        42: "empty.plt",
    }
    return write_tables(
        tmp_path / "given",
        activities=[
            (n, "010", "bus", None, NOON, name) for n, name in file_names.items()
        ],
        trackpoints=[
            (10 * n + m, n, *points[m]) for n in (1, 25, 27, 41) for m in range(2)
        ],
        track_lines=[
            ("010", f, *row) for f in files for row in enumerate(HEADER + files[f], 1)
        ],
    )


def test_reexported_tracks_rewrite_only_their_partition(spark, exports, tmp_path):
    before = make_compacted_store(spark, exports, tmp_path)
    new_end = NOON + timedelta(minutes=2)
    outcomes_df = maintenance.replace_reexported_tracks(
        spark, before.root, before.root, exports
    )
    assert rows(outcomes_df) == [
        (1, "unchanged", None, NOON, 2, 2, 10),
        (25, "replaced", NOON, new_end, 2, 2, 412),
        (26, "replaced", NOON, new_end, 0, 2, 414),
        (41, "rejected", None, NOON, 2, 2, 410),
        (42, "rejected", None, NOON, 0, 0, None),
    ]
    assert rewritten_partitions(before, TRACKPOINTS) == ["activity_id.range20.1"]

    after = TableStore(spark, before.root)
    rerun_df = maintenance.replace_reexported_tracks(
        spark, after.root, after.root, exports
    )
    assert (
        rerun_df.where("outcome = 'replaced'").isEmpty()
        and rewritten_partitions(after, TRACKPOINTS) == []
    )
    assert after.read(TRACKPOINTS).count() == 10
    assert rows(TableStore(spark, after.root).read(REJECTS)) == [
        ("010", "broken.plt", None, "bad_record"),
        ("010", "empty.plt", None, "empty"),
        ("010", "same.plt", 8, "bad_time"),
    ]


def test_failed_replacement_leaves_tables_unchanged(spark, exports, monkeypatch):
    before = read_core_tables(TableStore(spark, exports))
    original_stage = TableStore.stage

    def fail_on_points(store, table, df):
        if table == TRACKPOINTS:
            raise OSError("power cut")
        return original_stage(store, table, df)

    monkeypatch.setattr(TableStore, "stage", fail_on_points)
    with pytest.raises(OSError):
        maintenance.replace_reexported_tracks(spark, exports, exports)
    assert read_core_tables(TableStore(spark, exports)) == before
