"""Tests for track operators using synthetic tracks with known results."""

import json
from datetime import timedelta

import pytest

from tests.datasets import write_tables
from tests.support import assert_rows_equal, at, rows
from waytrace.plans import maintenance, maps, networks, tracks

NOON = at("2008-05-01 12:00:00")


def write_track_store(store_dir, *trajectories, mode=None):
    """Write a test store with one activity and one user per trajectory.

    Each trajectory is a list of (seconds after noon, latitude, longitude) tuples.
    """
    points = [
        (activity_id, point)
        for activity_id, trajectory in enumerate(trajectories, 1)
        for point in trajectory
    ]
    return write_tables(
        store_dir,
        activities=[
            (n, f"{n:03d}", mode, None, None, None)
            for n in range(1, len(trajectories) + 1)
        ],
        trackpoints=[
            (
                point_id,
                activity_id,
                latitude,
                longitude,
                0,
                NOON + timedelta(seconds=seconds),
            )
            for point_id, (activity_id, (seconds, latitude, longitude)) in enumerate(
                points, 1
            )
        ],
    )


def test_cleaning_flags_spikes_duplicates_and_invalid_points(spark, tmp_path):
    trajectory = [
        (0, 40.0, 6.0),
        (10, 41.0, 6.0),
        (20, 40.0, 6.0),
        (20, 40.1, 6.0),
        (30, 95.0, 0.0),
    ]
    status_rows = rows(
        tracks.clean_trackpoints(spark, write_track_store(tmp_path, trajectory))
    )
    assert [row[2] for row in status_rows] == [
        "kept",
        "spike",
        "kept",
        "repeat",
        "unusable",
    ]


def test_resampling_interpolates_across_antimeridian_and_skips_gaps(spark, tmp_path):
    trajectory = [(30, 0.0, 179.9), (150, 1.2, -179.9), (600, 5.0, 5.0)]
    assert_rows_equal(
        rows(tracks.resample_tracks(spark, write_track_store(tmp_path, trajectory))),
        [
            (1, at("2008-05-01 12:01:00"), 0.3, 179.95, True),
            (1, at("2008-05-01 12:02:00"), 0.9, -179.95, True),
            (1, at("2008-05-01 12:10:00"), 5.0, 5.0, False),
        ],
    )


def test_stay_point_can_span_multiple_blocks(spark, tmp_path, tiny_groups):
    approach = [(60 * n, 40.0 + 0.003 * n, 116.0) for n in range(10)]
    stay = [
        (600 + 60 * n, 40.03 + 0.0015 * (n % 3 - 1) * (n > 0), 116.0)
        for n in range(200)
    ]
    stays_df = tracks.stay_points(
        spark, write_track_store(tmp_path, approach + stay + [(99_000, 41.0, 116.0)])
    )
    assert rows(stays_df, "anchor_id", "n_points") == [(11, 200)]


def test_stay_anchors_are_evenly_spaced_across_blocks_at_constant_speed(
    spark, tmp_path, tiny_groups
):
    slow_trajectory = [(300 * n, 40.0 + 0.00011 * n, 116.0) for n in range(17 * 20)]
    stay_rows = rows(
        tracks.stay_points(spark, write_track_store(tmp_path, slow_trajectory)),
        "anchor_id",
        "n_points",
    )
    assert sorted(stay_rows) == [(1 + 17 * n, 17) for n in range(20)]


def test_simplification_keeps_only_endpoints_and_corners(spark, tmp_path, tiny_groups):
    trajectory = [
        (n, 40.0 + min(n, 100) / 1000, 116.0 + max(n - 100, 0) / 1000)
        for n in range(201)
    ]
    simplified_df = tracks.simplify_tracks(
        spark, write_track_store(tmp_path, trajectory)
    )
    assert rows(simplified_df, "id") == [(1,), (101,), (201,)]


def test_export_writes_one_valid_geojson_feature_per_line(spark, tmp_path, tiny_groups):
    trajectories = [
        [(n, n / 7, 1e-5 * n) for n in range(length)] for length in (80, 2, 1, 3)
    ]
    tracks.export_track_geometries(
        spark, write_track_store(tmp_path, *trajectories), str(tmp_path)
    )
    file_contents = [
        part_file.read_text() for part_file in (tmp_path / "tracks").glob("part-*")
    ]
    features = [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]
    assert sorted(
        features, key=lambda feature: feature["properties"]["activity_id"]
    ) == [
        {
            "type": "Feature",
            "properties": {
                "activity_id": n,
                "user_id": f"{n:03d}",
                "transportation_mode": None,
            },
            "geometry": {
                "type": "LineString",
                "coordinates": [[lon, lat] for _, lat, lon in trajectories[n - 1]],
            },
        }
        for n in (1, 2, 4)
    ]


def test_mode_plausibility_flags_only_sustained_high_speed(spark, tmp_path):
    walk_with_spike = [
        (60 * n, 41.0 if n == 5 else 40.0 + 0.0007 * n, 116.0) for n in range(11)
    ]
    driving_trajectory = [(60 * n, 40.0 + 0.007 * n, 116.0) for n in range(11)]
    store = write_track_store(
        tmp_path, walk_with_spike, driving_trajectory, mode="Walk"
    )
    plausibility_df = maintenance.mode_plausibility(spark, store)
    assert rows(plausibility_df, "activity_id", "share_too_fast", "doubtful") == [
        (1, 0.2, False),
        (2, 1.0, True),
    ]


def test_detects_encounters_across_antimeridian_and_pole(spark, tmp_path):
    store = write_track_store(
        tmp_path,
        [(0, 10.0, 179.9996), (0, 10.0, 179.9996)],
        [(60, 10.0, -179.9996), (61, 10.0, -180.0)],
        [(0, 89.9996, 0.0)],
        [(0, 89.9996, 180.0), (0, 89.9994, 180.0)],
    )
    assert rows(networks.user_encounters(spark, store)) == [
        ("001", "002", 2, 1, NOON),
        ("003", "004", 1, 1, NOON),
    ]


@pytest.mark.parametrize("zoom, tile", [(0, (0, 0)), (1, (1, 0)), (16, (53957, 24830))])
def test_zoom_partition_can_be_read_independently(spark, tmp_path, zoom, tile):
    maps.density_tiles(
        spark, write_track_store(tmp_path, [(0, 39.916, 116.397)]), str(tmp_path)
    )
    assert rows(spark.read.parquet(f"{tmp_path}/tiles/zoom={zoom}")) == [
        (*tile, 1, 0.0)
    ]
