"""Test task sizes in zone visit detection, using synthetic zones and tracks."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from tests.datasets import write_tables
from tests.support import assert_rows_equal, at, rows, settings
from waytrace.operators.geofences import find_zone_visits
from waytrace.primitives.sizing import MAX_TASK_ROWS
from waytrace.schema import TRACKPOINTS, ZONES
from waytrace.sources.store import read_tables

TIMES = [at("2008-05-01 12:00:00") + timedelta(seconds=step) for step in range(100)]


def make_two_polygon_zone_tables(spark, output_dir, n_tracks):
    """Return tables and expected visits for tracks that exit five two-polygon zones for one point."""
    ring = [
        {"longitude": x, "latitude": y} for x, y in [(0, 0), (2, 0), (2, 2), (0, 2)]
    ]
    points = [
        (100 * n + step, n, 3.0 if step == 60 else 1.0, 1.0, 0, time)
        for n in range(n_tracks)
        for step, time in enumerate(TIMES)
    ]
    store = write_tables(
        output_dir, trackpoints=points, zones=[(n % 5, [ring]) for n in range(10)]
    )
    return read_tables(spark, store, TRACKPOINTS, ZONES), [
        (zone, 100 * n + first, n, TIMES[first], TIMES[last], last - first + 1)
        for zone in range(5)
        for n in range(n_tracks)
        for first, last in [(0, 59), (61, 99)]
    ]


def test_visit_detection_bounds_task_size(spark, tmp_path):
    tables, expected = make_two_polygon_zone_tables(spark, tmp_path, 200)
    with settings(spark, {MAX_TASK_ROWS: 500}):
        actual = rows(
            find_zone_visits(*tables).withColumn("task", F.spark_partition_id())
        )
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(expected) / 10


def test_visit_spans_block_boundaries_in_long_track(spark, tmp_path, tiny_groups):
    tables, expected = make_two_polygon_zone_tables(spark, tmp_path, 3)
    assert_rows_equal(rows(find_zone_visits(*tables)), expected)
