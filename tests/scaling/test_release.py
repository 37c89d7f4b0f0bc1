"""Test masking for a user with clustered trip endpoints. The tracks and secret are synthetic."""

import random

from tests.datasets import write_tables
from tests.support import at, km_between, rows
from waytrace.operators.release import mask_points
from waytrace.schema import ACTIVITIES, TRACKPOINTS
from waytrace.sources.store import read_tables


def test_clustered_endpoints_are_masked_to_exact_radius_without_fanout(
    spark, tmp_path, no_broadcasts, checkpoints
):
    rng = random.Random(5)
    noon = at("2008-05-01 12:00:00")

    def sample_coords(jitter_deg, lat_offset=0.0):
        y, x = (rng.uniform(-jitter_deg, jitter_deg) for _ in "yx")
        return 10 + lat_offset + y, (x + 360) % 360 - 180

    endpoints = [sample_coords(rng.choice([2e-4, 2e-5])) for _ in range(500)]
    endpoints += [sample_coords(3e-7, lat_offset=3e-4) for _ in range(100)]
    waypoints = [sample_coords(3e-3) for _ in range(900)]
    waypoints += [
        sample_coords(1e-6, lat_offset=3e-4 + 0.2 / 111.19493) for _ in range(300)
    ]
    trips = [[endpoints[n], *waypoints[n::300], endpoints[n + 300]] for n in range(300)]
    trip_points = [(n, *coords) for n, trip in enumerate(trips) for coords in trip]
    points = [(point_id, *point, 0, noon) for point_id, point in enumerate(trip_points)]
    activities = [(n, "001", *[None] * 4) for n in range(300)]
    store = write_tables(tmp_path, activities=activities, trackpoints=points)

    masked_df = mask_points(
        *read_tables(spark, store, ACTIVITIES, TRACKPOINTS), "tea", min_users=1
    )
    assert dict(rows(masked_df, "point_id", "reason")) == {
        point[0]: (
            "private_spot"
            if any(km_between(point[2:4], end) <= 0.2 for end in endpoints)
            else None
        )
        for point in points
    }
    assert sum(ckpt.n_shuffled for ckpt in checkpoints) < 20 * len(points)
