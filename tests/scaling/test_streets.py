"""Test task sizes in trip rasterization, using synthetic tracks."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.datasets import write_tables
from tests.support import at, rows, settings
from waytrace.operators import streets
from waytrace.primitives.sizing import MAX_TASK_ROWS
from waytrace.schema import ACTIVITIES, TRACKPOINTS
from waytrace.sources.store import read_tables


def test_trip_rasterization_bounds_task_size(spark, tmp_path, no_broadcasts):
    noon = at("2008-05-01 12:00:00")
    points = [
        (
            100 * n + step,
            n,
            step / 1000,
            0.00015,
            0,
            noon + timedelta(seconds=10 * step),
        )
        for n in range(200)
        for step in range(11)
    ]
    activities = [(n, str(n % 7), "car", *[None] * 3) for n in range(200)]
    store = write_tables(tmp_path, activities=activities, trackpoints=points)
    tables = read_tables(spark, store, ACTIVITIES, TRACKPOINTS)
    with settings(spark, {MAX_TASK_ROWS: 1000}):
        task_counts = (
            streets._rasterize_trips(*tables).groupBy(F.spark_partition_id()).count()
        )
        assert max(n_rows for _, n_rows in rows(task_counts)) < 2000
        assert rows(streets.infer_network(*tables).streets, "n_trips", "n_users") == [
            (200, 7)
        ]
