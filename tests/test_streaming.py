"""Test streaming jobs, restarted after each micro-batch, against a batch reference in Python."""

import os
import re
from collections import Counter, defaultdict
from functools import partial
from time import monotonic

import pytest
from pyspark.errors import StreamingQueryException

from tests import datasets
from tests.support import assert_rows_equal, at, km_between, rows, settings
from waytrace.plans import live, maintenance
from waytrace.schema import (
    ACTIVITIES,
    BIGINT,
    REJECTS,
    TRACK_LINES,
    TRACKPOINTS,
    USERS,
    Table,
)
from waytrace.sources.arrivals import TrackArrivalStreamReader
from waytrace.sources.delivery import Delivery
from waytrace.sources.store import TableStore
from waytrace.streaming.loading import LoadLooseFiles
from waytrace.streaming.tables import BatchChanges, KeyedTable
from waytrace.streaming.totals import ModeTotals

DATA = datasets.make_edge_case_tables()
POINTS = DATA["trackpoints"]
USER_BY_ACTIVITY = {row[0]: row[1] for row in DATA["activities"] if row[1] is not None}

# Both batch boundaries fall inside the longest activity.
ORDERED_BATCHES = [POINTS[:450], POINTS[450:455], POINTS[455:]]
OUT_OF_ORDER_BATCHES = [POINTS[1::2], POINTS[::2]]

FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": 2000}


def is_filter_pushed_down(condition, plans):
    return any(
        condition in filters
        for filters in re.findall("PushedFilters: .*", "".join(plans))
    )


def run_micro_batches(spark, job, base_dir, table, batches):
    for batch_id, batch in enumerate(batches):
        datasets.write_table(base_dir / "landing" / f"{batch_id}.parquet", table, batch)
        result_df = job(spark, f"{base_dir}/landing", f"{base_dir}/store")
    return rows(result_df)


def is_usable(point):
    _, activity_id, latitude, longitude, _, time = point
    is_complete = None not in (activity_id, latitude, longitude, time)
    return is_complete and abs(latitude) <= 90 and abs(longitude) <= 180


def group_points(points, key):
    groups = defaultdict(list)
    for point in points:
        groups[key(point)].append(point)
    groups.pop(None, None)
    return groups.items()


def by_activity(points):
    return group_points(points, lambda point: point[1])


def group_by_user(points):
    return group_points(points, lambda point: USER_BY_ACTIVITY.get(point[1]))


def mode_totals():
    totals = defaultdict(lambda: [0, 0])
    for _, user_id, mode, start, end, _ in DATA["activities"]:
        total = totals[user_id, start and start.year, mode and mode.lower()]
        total[0] += 1
        total[1] += int((end - start).total_seconds() / 3600) if start and end else 0
    return [(*key, *total) for key, total in totals.items()]


def test_mode_totals(spark, tmp_path, tiny_partitions):
    batches = [DATA["activities"][::2], DATA["activities"][1::2]]
    assert_rows_equal(
        run_micro_batches(
            spark, live.stream_mode_totals, tmp_path, ACTIVITIES, batches
        ),
        mode_totals(),
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = ModeTotals(spark, f"{tmp_path}/store")
    query = job.start(f"{tmp_path}/landing", every="100 milliseconds")
    try:
        for batch_id in range(2):
            datasets.write_table(
                tmp_path / "upload", ACTIVITIES, DATA["activities"][batch_id::2]
            )
            (tmp_path / "upload").rename(tmp_path / "landing" / f"{batch_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(rows(job.result()), mode_totals())


@pytest.mark.parametrize("stored", [False, True])
def test_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, monkeypatch, stored
):
    for batch_id in range(2):
        path = tmp_path / "landing" / f"{batch_id}.parquet"
        datasets.write_table(path, ACTIVITIES, DATA["activities"][batch_id::2])
        os.utime(path, (batch_id, batch_id))
    original_commit = BatchChanges.commit

    def fail_on_commit(changes):
        if stored:
            original_commit(changes)
        raise OSError("power cut")

    def run_job():
        return ModeTotals(spark, f"{tmp_path}/store").run(
            f"{tmp_path}/landing", max_files=1
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchChanges, "commit", fail_on_commit)
        run_job()
    assert_rows_equal(rows(run_job()), mode_totals())


def test_activity_totals(spark, tmp_path, tiny_groups):
    expected = []
    for activity_id, points in by_activity(POINTS):
        positions = [point[2:4] for point in points if is_usable(point)]
        altitudes = [
            point[4] for point in points if point[4] is not None and point[4] > -777
        ]
        distance = sum(map(km_between, positions, positions[1:]), 0.0)
        altitude_gain = sum(max(b - a, 0) for a, b in zip(altitudes, altitudes[1:]))
        expected.append((activity_id, len(points), distance, altitude_gain))
    actual = run_micro_batches(
        spark, live.stream_activity_totals, tmp_path, TRACKPOINTS, ORDERED_BATCHES
    )
    assert_rows_equal(actual, expected)


def test_gap_alerts(spark, tmp_path):
    expected = [
        (
            point[0],
            activity_id,
            previous[0],
            int(delta),
            "gap" if delta > 0 else "reversal",
        )
        for activity_id, points in by_activity(point for point in POINTS if point[5])
        for previous, point in zip(points, points[1:])
        if abs(delta := (point[5] - previous[5]).total_seconds()) >= 360
    ]
    assert_rows_equal(
        run_micro_batches(
            spark, live.stream_gap_alerts, tmp_path, TRACKPOINTS, ORDERED_BATCHES
        ),
        expected,
    )


def test_flags_late_duplicate_and_invalid_points(spark, tmp_path, tiny_partitions):
    duplicates = [(point[0] + 10_000, *point[1:]) for point in POINTS]
    statuses = {}
    for _, points in by_activity(filter(is_usable, POINTS + duplicates)):
        seen, max_event_time = set(), points[0][5]
        for point_id, _, latitude, longitude, _, time in points:
            dedup_key = (time, latitude, longitude)
            max_event_time = max(max_event_time, time)
            is_late = (max_event_time - time).total_seconds() >= 360
            statuses[point_id] = (
                "late" if is_late else "repeat" if dedup_key in seen else "accepted"
            )
            seen.add(dedup_key)
    batches = [*ORDERED_BATCHES, duplicates]
    actual = run_micro_batches(
        spark, live.stream_screen_points, tmp_path, TRACKPOINTS, batches
    )
    assert_rows_equal(
        actual, [(*p[:2], statuses.get(p[0], "unusable")) for p in POINTS + duplicates]
    )


def test_place_presence(spark, awkward, tmp_path, tiny_partitions, intermediate_plans):
    visitors = defaultdict(list)
    for _, activity_id, latitude, longitude, _, time in POINTS:
        for place_id, _, _, y, x, half_width in DATA["places"]:
            is_complete = activity_id in USER_BY_ACTIVITY and None not in (
                latitude,
                longitude,
                time,
            )
            if (
                is_complete
                and abs(latitude - y) < half_width
                and abs(longitude - x) < half_width
            ):
                visitors[place_id, time.replace(minute=0, second=0)].append(
                    USER_BY_ACTIVITY[activity_id]
                )
    job = partial(live.stream_place_presence, activities_from=awkward)
    expected = [(*key, len(users), len(set(users))) for key, users in visitors.items()]
    with settings(spark, FULL_PLAN_CONF):
        assert_rows_equal(
            run_micro_batches(spark, job, tmp_path, TRACKPOINTS, OUT_OF_ORDER_BATCHES),
            expected,
        )
    assert is_filter_pushed_down("GreaterThanOrEqual(window_start,", intermediate_plans)


@pytest.mark.usefixtures("tiny_partitions")
def test_sessions_extend_and_merge(
    spark, awkward, tmp_path, tiny_groups, intermediate_plans
):
    expected = []
    for user_id, points in group_by_user(point for point in POINTS if point[5]):
        sessions = []
        for point in sorted(points, key=lambda point: point[5]):
            if not sessions or (point[5] - sessions[-1][-1][5]).total_seconds() >= 360:
                sessions.append([])
            sessions[-1].append(point)
        expected += [
            (user_id, s[0][5], s[-1][5], len(s), len({p[1] for p in s}))
            for s in sessions
        ]
    job = partial(live.stream_recording_sessions, activities_from=awkward)
    with settings(spark, FULL_PLAN_CONF):
        assert_rows_equal(
            run_micro_batches(spark, job, tmp_path, TRACKPOINTS, OUT_OF_ORDER_BATCHES),
            expected,
        )
    assert is_filter_pushed_down("GreaterThanOrEqual(session_end,", intermediate_plans)


def test_latest_positions(spark, awkward, tmp_path, tiny_partitions):
    latest = {
        user_id: max(points, key=lambda point: (point[5], point[0]))
        for user_id, points in group_by_user(filter(is_usable, POINTS))
    }
    job = partial(live.stream_latest_positions, activities_from=awkward)
    expected = [
        (user_id, *point[:2], point[5], *point[2:4])
        for user_id, point in latest.items()
    ]
    assert_rows_equal(
        run_micro_batches(spark, job, tmp_path, TRACKPOINTS, OUT_OF_ORDER_BATCHES),
        expected,
    )


def test_raw_files_are_loaded_incrementally(spark, tmp_path):
    start = at("2008-05-01 10:00:00")
    end = at("2008-05-01 10:01:00")
    track = datasets.HEADER + [datasets.track_line(time) for time in (start, end)]
    labels = [datasets.LABEL_HEADER, datasets.label_line(start, end, "walk")]
    landing = datasets.write_files(
        tmp_path / "landing", {"Data/001/labels.txt": labels}
    )
    for i, name in enumerate(["new", "copied with its old date", "_hidden"]):
        datasets.write_files(landing, {f"Data/001/Trajectory/{name}.plt": track})
        if i:
            os.utime(f"{landing}/Data/001/Trajectory/{name}.plt", (1e9, 1e9))
        result_df = live.stream_load_files(
            spark, landing, f"{tmp_path}/store", landing, loose=True
        )
    assert rows(result_df, "id", "source_file", "n_points") == [
        (1, "new.plt", 2),
        (2, "copied with its old date.plt", 2),
        (3, "_hidden.plt", 2),
    ]


def test_running_stream_processes_hidden_and_empty_files_exactly_once(spark, tmp_path):
    start = at("2008-05-01 10:00:00")
    end = at("2008-05-01 10:01:00")
    track = datasets.HEADER + [datasets.track_line(time) for time in (start, end)]
    labels = [datasets.LABEL_HEADER, datasets.label_line(start, end, "walk")]
    initial_files = {"Data/001/labels.txt": labels, "Data/001/Trajectory/a.plt": track}
    landing = datasets.write_files(tmp_path / "landing", initial_files)
    target = f"{tmp_path}/store"
    job = LoadLooseFiles(spark, target, Delivery(spark, landing), USERS.empty(spark))
    query = job.start(landing, every="200 milliseconds", max_files=1)

    def wait_until(condition):
        deadline = monotonic() + 240
        while not condition():
            assert not query.awaitTermination(1) and monotonic() < deadline

    try:
        wait_until(lambda: job.store.version == 2)
        for name, lines in {"_b.plt": track, "empty.plt": []}.items():
            datasets.write_files(tmp_path, {"upload": lines})
            os.utime(tmp_path / "upload", (1e9, 1e9))
            (tmp_path / "upload").rename(f"{landing}/Data/001/Trajectory/{name}")
        wait_until(lambda: job.store.version >= 4)
        wait_until(lambda: query.lastProgress["batchId"] > job.store.last_batch)
    finally:
        query.stop()
    assert job.store.version == 4
    assert rows(job.result(), "id", "source_file", "n_points") == [
        (1, "a.plt", 2),
        (2, "_b.plt", 2),
    ]
    assert rows(job.store.read(REJECTS)) == [("001", "empty.plt", None, "empty")]


def test_incremental_scan_lists_recent_files_and_full_scan_lists_all(tmp_path):
    names = [
        "old/Trajectory/a.plt",
        "new/Trajectory/.b.plt",
        "new/Trajectory/c.txt",
        "x/Trajectory",
    ]
    datasets.write_files(tmp_path, dict.fromkeys([*names, "stray.plt"], ""))
    for path in [*tmp_path.rglob("*"), tmp_path]:
        os.utime(path, (1e9, 1e9))
    os.utime(tmp_path / "new" / "Trajectory")
    reader = TrackArrivalStreamReader(
        f"file:{tmp_path}", "run", n_tasks=2, slack=60, sweep=3600
    )
    latest_offset = reader.latestOffset()

    def list_files(start_offset):
        return sorted(
            row[1]
            for part in reader.partitions(start_offset, latest_offset)
            for row in reader.read(part)
        )

    assert list_files(latest_offset) == [".b.plt"]
    assert list_files(reader.initialOffset()) == [".b.plt", "a.plt"]


def test_upserts_rewrite_only_affected_partitions(spark, tmp_path, tiny_partitions):
    counts = Table.of("counts", key=BIGINT, value=BIGINT).partitioned("key", "value")
    table = KeyedTable(counts, ("key",))
    store = TableStore(spark, str(tmp_path))
    expected = Counter()
    partition_zero_paths = set()
    for batch_id in range(5):
        changes = BatchChanges(store, batch_id)
        updates_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id AS key", f"{batch_id}L AS value"
        )
        changes.upsert(
            table, updates_df, replacing=spark.range(1, batch_id + 1, 2).toDF("key")
        )
        changes.commit()
        for key in range(1, batch_id + 1, 2):
            del expected[key]
        dict.update(expected, rows(updates_df))
        assert rows(spark.read.parquet(*store.paths("counts"))) == sorted(
            expected.items()
        )
        assert len(store.paths("counts")) == len(expected)
        partition_zero_paths.update(
            path for path in store.paths("counts") if path.endswith(".0")
        )
    assert len(partition_zero_paths) == 1


def test_appended_table_is_compacted_between_batches(spark, tmp_path):
    table = Table.of("numbers", number=BIGINT)
    for batch_id in range(8):
        changes = BatchChanges(TableStore(spark, str(tmp_path)), batch_id)
        changes.append(table, spark.range(batch_id, batch_id + 1).toDF("number"))
        changes.commit()
    maintenance.compact_store(spark, str(tmp_path), str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert len(store.paths("numbers")) == 1 and store.last_batch == 7
    assert rows(store.read(table)) == [(number,) for number in range(8)]
