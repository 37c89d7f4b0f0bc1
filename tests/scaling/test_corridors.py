"""Test shuffle volume in corridor mining, using synthetic tracks."""

import pytest

from tests.datasets import write_tables
from tests.support import assert_rows_equal, at, rows, settings
from waytrace.plans import networks
from waytrace.primitives.sizing import MAX_GROUP_ROWS


@pytest.mark.parametrize("max_group_rows", [100_000, 100])
def test_route_counting_bounds_shuffle_volume(
    spark, tmp_path, checkpoints, max_group_rows
):
    users = [str(min(n, 4)) for n in range(100)]
    paths = [[(x, 0 if x < 7 else n + 1) for x in range(40)] for n in range(100)]
    points = [
        (100 * n + x, n, y / 100 + 0.005, x / 100 + 0.005, 0, at("2008-05-01 12:00:00"))
        for n, path in enumerate(paths)
        for x, y in path
    ]
    activities = [(n, user, *[None] * 4) for n, user in enumerate(users)]
    store = write_tables(tmp_path, activities=activities, trackpoints=points)
    with settings(spark, {MAX_GROUP_ROWS: max_group_rows}):
        actual = rows(networks.frequent_routes(spark, store))
    assert_rows_equal(actual, [(">".join(f"{x}:0" for x in range(7)), 7, 100, 5)])
    assert sum(ckpt.n_shuffled for ckpt in checkpoints) < 10 * len(points)
