"""Test shuffle volume per altitude calibration iteration, using synthetic tracks."""

import numpy as np
import pytest

from tests.datasets import write_tables
from tests.support import at, rows, settings
from waytrace.operators.calibration import calibrate
from waytrace.primitives.sizing import MAX_GROUP_ROWS
from waytrace.schema import TRACKPOINTS
from waytrace.sources.store import read_tables


def test_iterations_do_not_shuffle_crossings(
    spark, tmp_path, no_broadcasts, checkpoints
):
    visits = [(n, x) for n in range(60) for x in range(n % 3 * 10, n % 3 * 10 + 70)]
    altitudes = [3 * x + 17 * (n % 11) + n * x % 5 for n, x in visits]
    points = [
        (point_id, n, 0.0005, x / 1000 + 0.0005, altitude, at("2008-05-01 12:00:00"))
        for point_id, ((n, x), altitude) in enumerate(zip(visits, altitudes))
    ]
    (points_df,) = read_tables(
        spark, write_tables(tmp_path, trackpoints=points), TRACKPOINTS
    )
    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        actual = dict(
            rows(calibrate(points_df, tolerance=1e-6), "activity_id", "altitude_offset")
        )

    identity = np.eye(60 + 90)
    design_matrix = [
        *[identity[n] + identity[60 + x] for n, x in visits],
        *identity[:60],
    ]
    solution = np.linalg.lstsq(design_matrix, altitudes + [0] * 60)[0]
    assert actual == pytest.approx(dict(enumerate(solution[:60])), abs=1e-3)
    shuffle_counts = [
        ckpt.n_shuffled for ckpt in checkpoints if "product" in ckpt.columns
    ]
    assert shuffle_counts and max(shuffle_counts) < len(visits) / 2
