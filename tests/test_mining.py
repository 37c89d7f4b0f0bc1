"""Check track masking, altitude calibration and routes against brute force. Secrets are fake."""

import hmac
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.datasets import make_edge_case_tables, write_tables
from tests.support import assert_rows_equal, at, km_between, rows
from waytrace.operators import corridors, encounters
from waytrace.plans import networks, tracks
from waytrace.schema import ACTIVITIES, TRACKPOINTS
from waytrace.sources.store import read_tables

NOON = at("2008-05-01 12:00:00")


def make_shared_road_data():
    """Return edge-case activities and points, plus trips on a road crossing the antimeridian."""
    rng = random.Random(3)
    tables = make_edge_case_tables()
    activities = list(tables["activities"])
    points = list(tables["trackpoints"])
    point_ids = itertools.count(100_000)
    for activity_id in range(5000, 5030):
        activities.append(
            (
                activity_id,
                f"u{activity_id % 9}",
                rng.choice(["bus", "Airplane"]),
                *[None] * 3,
            )
        )
        first_step = rng.randrange(40)
        offset = rng.randrange(-300, 300)
        for step in range(first_step, first_step + rng.randrange(1, 60)):
            longitude = (179.94 + 0.0015 * step + 180) % 360 - 180
            altitude = 5 * step + offset + rng.randrange(9)
            timestamp = NOON + timedelta(seconds=7 * step)
            points.append(
                (next(point_ids), activity_id, 10.0005, longitude, altitude, timestamp)
            )
    return activities, points


ROAD_ACTIVITIES, ROAD_POINTS = make_shared_road_data()
USER_BY_ACTIVITY = {row[0]: row[1] for row in ROAD_ACTIVITIES}
VALID_POINTS = sorted(
    row
    for row in ROAD_POINTS
    if None not in (*row[1:4], row[5]) and abs(row[2]) <= 90 and abs(row[3]) <= 180
)


@pytest.fixture(scope="module")
def road(tmp_path_factory):
    root = tmp_path_factory.mktemp("road")
    return write_tables(root, activities=ROAD_ACTIVITIES, trackpoints=ROAD_POINTS)


def cell(point, cell_degrees):
    return math.floor(point[3] / cell_degrees), math.floor(point[2] / cell_degrees)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def pseudonym(user):
    return hmac.digest(b"tea", user.encode(), "sha256").hex()


def tracks_with_user():
    return group_by_key(
        (point[1], point)
        for point in VALID_POINTS
        if USER_BY_ACTIVITY.get(point[1]) is not None
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_masking_suppresses_only_private_locations_and_rare_cells(
    request, spark, road, tmp_path, crowded
):
    if crowded:
        request.getfixturevalue("tiny_groups")
    user_tracks = [
        (USER_BY_ACTIVITY[activity_id], track)
        for activity_id, track in tracks_with_user().items()
    ]
    endpoints = group_by_key(
        (user, track[i][2:4]) for user, track in user_tracks for i in (0, -1)
    )
    points = [(user, point) for user, track in user_tracks for point in track]
    public_points = [
        (u, p)
        for u, p in points
        if all(km_between(p[2:4], e) > 0.2 for e in endpoints[u])
    ]
    users_by_cell = group_by_key(
        (cell(point, 0.001), user) for user, point in public_points
    )
    expected = [
        (p[0], pseudonym(user), *cell(p, 0.001), p[5].replace(second=0))
        for user, p in public_points
        if len(set(users_by_cell[cell(p, 0.001)])) >= 3
    ]
    assert_rows_equal(
        rows(tracks.publish_masked_tracks(spark, road, str(tmp_path), "tea")), expected
    )
    assert_rows_equal(
        rows(spark.read.parquet(f"{tmp_path}/release")), [row[1:] for row in expected]
    )
    assert expected and rows(spark.read.parquet(f"{tmp_path}/withheld")) == [
        ("private_spot", len(points) - len(public_points)),
        ("rare_cell", len(public_points) - len(expected)),
    ]


def test_ground_levels_and_altitude_offsets_converge(spark, road, tmp_path):
    non_flight_ids = {row[0] for row in ROAD_ACTIVITIES if row[2] != "Airplane"}
    ground_points = [
        p
        for p in VALID_POINTS
        if p[1] in non_flight_ids and p[4] is not None and p[4] > -777
    ]
    altitudes = group_by_key(((p[1], *cell(p, 0.001)), p[4]) for p in ground_points)
    actual = rows(tracks.calibrate_altitudes(spark, road, str(tmp_path)))
    medians = [
        (*key, float(statistics.median(values))) for key, values in altitudes.items()
    ]
    assert_rows_equal([row[:4] for row in actual], medians)

    cells = group_by_key(
        ((x, y, level), observed - offset)
        for _, x, y, observed, level, offset in actual
    )
    trips = group_by_key(
        ((activity_id, offset), observed - level)
        for activity_id, _, _, observed, level, offset in actual
    )
    assert all(
        abs(key[-1] - statistics.mean(residuals)) < 0.001
        for key, residuals in cells.items()
    )
    assert all(
        abs(key[-1] - sum(residuals) / (len(residuals) + 1)) <= 0.25
        for key, residuals in trips.items()
    )
    assert_rows_equal(
        rows(spark.read.parquet(f"{tmp_path}/ground_levels")), list(cells)
    )
    offsets = dict(trips.keys())
    calibrated = rows(spark.read.parquet(f"{tmp_path}/points"), "id", "altitude")
    assert_rows_equal(
        calibrated,
        [(point[0], point[4] - offsets[point[1]]) for point in ground_points],
    )


def test_frequent_routes_spanning_multiple_strides(spark, road):
    activities_by_route = defaultdict(set)
    for activity_id, track in tracks_with_user().items():
        cells = [
            cell(point, 0.004) for point in sorted(track, key=lambda p: (p[5], p[0]))
        ]
        path = [f"{x}:{y}" for (x, y), _ in itertools.groupby(cells)]
        for start in range(len(path)):
            for end in range(start + 3, len(path) + 1):
                activities_by_route[">".join(path[start:end])].add(activity_id)
    user_counts = {
        route: len({USER_BY_ACTIVITY[n] for n in ids})
        for route, ids in activities_by_route.items()
    }
    user_counts = {route: n for route, n in user_counts.items() if n >= 3}
    expected = [
        (route, route.count(">") + 1, len(activities_by_route[route]), n)
        for route, n in user_counts.items()
        if sum(
            f">{route}>" in f">{other}>" and m == n for other, m in user_counts.items()
        )
        == 1
    ]
    tables = read_tables(spark, road, ACTIVITIES, TRACKPOINTS)
    assert_rows_equal(
        rows(corridors.find_frequent_routes(*tables, 3, cell_degrees=0.004, stride=5)),
        expected,
    )
    assert max(row[1] for row in expected) > 15


def test_frequent_route_with_two_thousand_cells(spark, tmp_path):
    cells = [(n, step) for n in range(5) for step in range(2000)]
    store = write_tables(
        tmp_path,
        activities=[(n, str(n), *[None] * 4) for n in range(5)],
        trackpoints=[
            (i, n, 0.005, x / 100 + 0.005, 0, NOON) for i, (n, x) in enumerate(cells)
        ],
    )
    route = ">".join(f"{x}:0" for x in range(2000))
    assert rows(networks.frequent_routes(spark, store)) == [(route, 2000, 5, 5)]


def test_skewed_encounter_join_is_balanced(spark, tmp_path, no_broadcasts, monkeypatch):
    store = write_tables(
        tmp_path,
        activities=[(n, f"{n:03d}", *[None] * 4) for n in range(600)],
        trackpoints=[(n, n, 40.0, 116.0, 0, NOON) for n in range(600)],
    )
    candidates, pair_up = [], encounters.pair_up

    def spy_pair_up(visitors, presence):
        candidates.append(pair_up(visitors, presence))
        return candidates[-1]

    monkeypatch.setattr(encounters, "pair_up", spy_pair_up)
    assert networks.user_encounters(spark, store).count() == 600 * 599 // 2
    partition_ids = candidates[0].select(F.spark_partition_id().alias("task"))
    partition_sizes = Counter(dict(rows(partition_ids.groupBy("task").count())))
    assert max(partition_sizes.values()) <= partition_sizes.total() / 4


@pytest.mark.parametrize(
    "job",
    [
        tracks.publish_masked_tracks,
        tracks.calibrate_altitudes,
        networks.frequent_routes,
    ],
)
def test_empty_tables(spark, nothing, job):
    assert job(spark, nothing).isEmpty()
