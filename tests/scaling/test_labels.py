"""Test point labelling when the labels table is too large to broadcast, using synthetic data."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, sort_rows, rows, settings
from waytrace.functions.conventions import MODE
from waytrace.operators.labels import label_points
from waytrace.primitives.sizing import MAX_TASK_ROWS

NOON = at("2008-05-01 12:00:00")
LABELS = [
    (
        user,
        line_no,
        NOON + timedelta(minutes=start),
        NOON + timedelta(minutes=end),
        mode,
    )
    for user, line_no, start, end, mode in [
        ("a", 2, 0, 10, "walk"),
        ("a", 3, 5, 50, "bus"),
        ("a", 4, 40, 100_000, "boat"),
        ("b", 2, 20, 30, "bike"),
    ]
]


@pytest.fixture
def label(spark, no_broadcasts, tiny_groups):
    labels = spark.createDataFrame(
        LABELS,
        "user_id string, line_no long, start_date_time timestamp_ntz, "
        f"end_date_time timestamp_ntz, {MODE} string",
    )
    schema = "user_id string, id long, date_time timestamp_ntz"
    with settings(spark, {MAX_TASK_ROWS: 100}):
        yield lambda points: label_points(spark.createDataFrame(points, schema), labels)


def first_label(user, time):
    for label_user, line_no, start, end, mode in LABELS:
        if label_user == user and time and start <= time <= end:
            return line_no, mode
    return None, None


def test_returns_one_row_per_point_with_first_matching_label(label):
    times = [None, *(NOON + timedelta(minutes=n) for n in range(-5, 70))]
    points = 2 * [
        (user, n, time)
        for user in ("a", "b", "c", None)
        for n, time in enumerate(times)
    ]
    expected = [(user, n, time, *first_label(user, time)) for user, n, time in points]
    assert rows(label(points)) == sort_rows(expected)


def test_points_with_identical_timestamps_are_distributed_across_tasks(label):
    labelled_df = label([("a", n, NOON) for n in range(4000)])
    task_counts = labelled_df.groupBy(F.spark_partition_id(), MODE).count().collect()
    assert sum(row["count"] for row in task_counts if row[MODE] == "walk") == 4000
    assert max(row["count"] for row in task_counts) <= 1000
