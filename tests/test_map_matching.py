"""Tests for map matching on synthetic streets and tracks."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.brute_force import StreetNetwork, assert_min_cost_matches
from tests.datasets import write_tables
from tests.support import at, km_between, rows
from waytrace.plans import networks

NOON = at("2008-05-01 12:00:00")


def run_map_matching(spark, root, segments, tracks):
    """Run map matching and return each point's (latitude, longitude, street_km) by track."""
    points = [
        (1000 * n - step, n, *position, 0, NOON + timedelta(seconds=step))
        for n, track in enumerate(tracks)
        for step, position in enumerate(track)
    ]
    segment_rows = [(n, *a, *b) for n, (a, b) in enumerate(segments)]
    source = write_tables(root, trackpoints=points, street_segments=segment_rows)
    matches = rows(networks.match_tracks_to_streets(spark, source, source))
    assert sorted(row[:2] for row in matches) == sorted(point[:2] for point in points)
    match_by_id = {row[0]: row[2:] for row in matches}
    return [
        [match_by_id[1000 * n - step] for step in range(len(t))]
        for n, t in enumerate(tracks)
    ]


def test_noisy_route_does_not_snap_to_parallel_street(spark, tmp_path):
    main_street, parallel_street = (
        [(y, 116 + n / 500) for n in range(11)] for y in (40.0, 40.0002)
    )
    isolated_segment = (40.005, 116.0), (40.005, 116.002)
    segments = [
        *pairwise(main_street),
        *pairwise(parallel_street),
        (main_street[0], parallel_street[0]),
        isolated_segment,
    ]
    segments += [
        ((None, 116.0), main_street[0]),
        (main_street[3], main_street[3]),
        segments[0],
    ]
    noisy_track = [
        (40 + (0.00014 if n % 4 == 2 else -0.00002), 116.002 + n / 2000)
        for n in range(30)
    ]
    disconnected_track = [
        (40.0, 116.001),
        (40.005, 116.001),
        (41.0, 116.0),
        (40.005, 116.0015),
    ]

    noisy_matches, disconnected_matches = run_map_matching(
        spark, tmp_path, segments, [noisy_track, disconnected_track]
    )
    assert {latitude for latitude, *_ in noisy_matches} == {40.0}
    assert [km for *_, km in disconnected_matches] == [0.0, None, None, 0.0]
    expected_km = pytest.approx(
        km_between((40, noisy_track[0][1]), (40, noisy_track[-1][1]))
    )
    totals = rows(spark.read.parquet(f"{tmp_path}/street_distances"))
    assert totals == [(0, 30, 30, expected_km), (1, 4, 3, 0.0)]


@pytest.mark.parametrize("limits", [[], ["tiny_groups", "no_broadcasts"]])
def test_matched_paths_have_minimum_cost_on_irregular_network(
    spark, tmp_path, request, limits
):
    for fixture_name in limits:
        request.getfixturevalue(fixture_name)
    rng, segments, tracks = random.Random(4), [], []
    for origin in [(-0.002, -0.002), (70.0, 179.98)]:
        junctions = {
            (i, j): tuple(
                o + (n + rng.uniform(-0.3, 0.3)) / 1000 for o, n in zip(origin, (i, j))
            )
            for i in range(6)
            for j in range(6)
        }
        for (i, j), junction in junctions.items():
            neighbours = [
                (i + 1, j),
                (i, j + 1) if i == 0 or rng.random() < 0.5 else None,
            ]
            segments += [
                (junction, junctions[key]) for key in neighbours if key in junctions
            ]
        for n_points in (1, 12, 90):
            waypoints = rng.choices(list(junctions.values()), k=n_points)
            noise = 0.0005 if n_points == 12 else 0.00015
            tracks.append(
                [tuple(v + rng.uniform(-noise, noise) for v in p) for p in waypoints]
            )
    network = StreetNetwork(segments)
    for track, matches in zip(
        tracks, run_map_matching(spark, tmp_path, segments, tracks)
    ):
        assert_min_cost_matches(network, track, matches)


def test_empty_street_network_leaves_points_unmatched(spark, tmp_path):
    assert run_map_matching(spark, tmp_path, [], [[(40.0, 116.0)]]) == [
        [(None, None, None)]
    ]
