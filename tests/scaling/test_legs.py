"""Test task sizes when segmenting tracks into legs, using synthetic diaries."""

import pytest

from tests.datasets import HEADER, LABEL_HEADER, write_table
from tests.support import at, rows, settings
from waytrace.plans import learning
from waytrace.primitives.sizing import MAX_TASK_ROWS
from waytrace.schema import DIARY_LABEL_LINES, DIARY_LINES

N_FILES = 200


@pytest.fixture
def diaries(spark, tmp_path):
    """Write a labelled 20-minute walk for each user and limit tasks to 500 rows."""
    track = [
        f"{40 + n / 1500:.6f},116.0,0,50,0,2008-05-01,12:{n:02d}:00" for n in range(20)
    ]
    label = "2008/05/01 12:00:00\t2008/05/01 12:19:00\twalk"
    file_metadata = {"file_name": "walk.plt", "uploaded_at": at("2008-05-02 00:00:00")}
    for table, lines in (DIARY_LINES, HEADER + track), (
        DIARY_LABEL_LINES,
        [LABEL_HEADER, label],
    ):
        records = [
            {
                **file_metadata,
                "user_id": f"{user:03d}",
                "line_no": line_no,
                "line": line,
            }
            for user in range(N_FILES)
            for line_no, line in enumerate(lines, 1)
        ]
        values = [[record[name] for name in table.columns] for record in records]
        write_table(tmp_path / f"{table.name}.parquet", table, values)
    with settings(spark, {MAX_TASK_ROWS: 500}):
        yield str(tmp_path)


def max_minutes_per_task(checkpoints):
    (minutes_checkpoint,) = (ckpt for ckpt in checkpoints if "band" in ckpt.columns)
    return max(minutes_checkpoint.rows_by_task)


def test_leg_detection_bounds_task_size(spark, diaries, checkpoints):
    result_df = learning.detect_mode_changes(spark, diaries)
    assert rows(result_df, "n_points", "predicted_mode") == [(20, "walk")] * N_FILES
    assert max_minutes_per_task(checkpoints) <= 500


def test_journey_summary_bounds_task_size(spark, diaries, checkpoints):
    result_df = learning.journey_summary(spark, diaries)
    assert rows(result_df, "n_legs", "main_mode") == [(1, "walk")] * N_FILES
    assert max_minutes_per_task(checkpoints) <= 500


def test_non_broadcast_label_join_bounds_task_size(
    spark, diaries, checkpoints, no_broadcasts
):
    result_df = learning.journey_summary(spark, diaries)
    assert rows(result_df, "n_legs", "main_mode") == [(1, "walk")] * N_FILES
    points_checkpoint = next(ckpt for ckpt in checkpoints if "latitude" in ckpt.columns)
    assert sum(points_checkpoint.rows_by_task) == 20 * N_FILES
    assert max(points_checkpoint.rows_by_task) <= 2000


def test_minute_decoding_bounds_task_size_without_extra_shuffle(
    spark, diaries, checkpoints
):
    learning.journey_summary(spark, diaries)
    (legs_checkpoint,) = (ckpt for ckpt in checkpoints if "state" in ckpt.columns)
    assert 20 * max(legs_checkpoint.rows_by_task) <= 500
    assert legs_checkpoint.n_shuffled == 20 * N_FILES
