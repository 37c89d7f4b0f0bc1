"""Tests for geofences, the clustered layout, contours and convex hulls on synthetic data."""

import math
import random
from datetime import timedelta
from itertools import pairwise, product

import pyarrow.dataset as ds
import pytest

from tests import brute_force
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    km_between,
    get_executed_plan,
    rows,
)
from waytrace.functions import hilbert
from waytrace.operators import contours, ranges
from waytrace.plans import maintenance, maps, maps_sql, questions
from waytrace.schema import ACTIVITIES, TRACKPOINTS
from waytrace.sources import clustered
from waytrace.sources.store import TableStore, read_tables

NOON = at("2008-05-01 12:00:00")


def make_trackpoints(tracks):
    """Build trackpoint rows, one day apart, from lists of (longitude, latitude) pairs."""
    points = [(n, y, x) for n, track in enumerate(tracks) for x, y in track]
    return [(n, *point, 0, NOON + timedelta(days=n)) for n, point in enumerate(points)]


def square(west, south, side):
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]


def doubled_area(ring):
    return sum(ax * by - ay * bx for (ax, ay), (bx, by) in pairwise([*ring, ring[0]]))


def test_geofence_visits_split_at_holes_but_not_at_antimeridian(spark, tmp_path):
    zones = [(1, [square(0, 0, 8), square(3, 3, 2)]), (2, [square(179, 0, 2)])]
    zones += [(3, None), (4, [[], [(1, 4)], None]), (None, [square(0, 0, 8)]), zones[1]]
    tracks = [
        [(x, 4) for x in (-1, 1, 2, 4, 6, 9)],
        [(179.5, 1), (-179.5, 1), (-178, 1)],
    ]
    source = write_tables(tmp_path, trackpoints=make_trackpoints(tracks), zones=zones)
    actual = rows(
        maps.geofence_visits(spark, source), "place_id", "first_point_id", "n_points"
    )
    assert actual == [(1, 1, 2), (1, 4, 1), (2, 6, 2)]


@pytest.mark.parametrize("limits", [[], ["tiny_groups", "no_broadcasts"]])
def test_irregular_geofence_visits_match_brute_force_ray_casting(
    spark, tmp_path, request, limits
):
    for fixture_name in limits:
        request.getfixturevalue(fixture_name)
    rng, zones, tracks = random.Random(5), [], []
    zone_specs = [
        (116.4, 39.9, 0.01, 9),
        (116.4, 39.9, 0.02, 700),
        (-179.9, -16, 2, 30),
        (0, 0, 300, 12),
    ]
    for x, y, size, n_vertices in zone_specs:
        angles = [math.tau * n / n_vertices for n in range(n_vertices)]
        polar_coords = [(size * rng.uniform(0.4, 1), angle) for angle in angles]
        rings = [
            [
                (x + k * r * math.cos(a), y + k * r * math.sin(a))
                for r, a in polar_coords
            ]
            for k in (1, 0.3)
        ]
        zones.append((n_vertices, rings))
        points = [
            (x + rng.uniform(-size, size), y + rng.uniform(-size, size))
            for _ in range(400)
        ]
        tracks.append([((lon + 180) % 360 - 180, lat) for lon, lat in points])
    source = write_tables(tmp_path, trackpoints=make_trackpoints(tracks), zones=zones)
    visits = maps.geofence_visits(spark, source)
    assert_matches_sql(visits, source, maps_sql.ZONE_VISITS)
    assert len(set(rows(visits, "place_id"))) == len(zone_specs)


def test_hilbert_curve_visits_each_cell_once_in_adjacent_order():
    cells = {
        hilbert.encode_cell(0, x, y, 5)[0]: (x, y)
        for x, y in product(range(32), repeat=2)
    }
    assert all(math.dist(cells[key], cells[key + 1]) == 1 for key in range(1023))


def test_key_ranges_cover_bounding_box():
    rng = random.Random(6)
    for size, max_ranges in product([1e-6, 0.01, 3, 500], [1, 5]):
        west, south = rng.choice(
            [(-size / 2, -size / 3), (rng.uniform(-200, 200), 39.9)]
        )
        key_ranges = hilbert.key_ranges(
            west, south, west + size, south + size, max_ranges
        )
        assert 0 < len(key_ranges) <= max_ranges
        for x_frac, y_frac in product(
            [0, 1, *[rng.random() for _ in range(9)]], repeat=2
        ):
            cell = hilbert.cell(west + x_frac * size), hilbert.cell(
                south + y_frac * size
            )
            key, _ = hilbert.encode_cell(0, *cell, hilbert.BITS)
            assert any(low <= key <= high for low, high in key_ranges)


def test_box_search_prunes_most_row_groups_of_clustered_points(spark, sample, tmp_path):
    points = maps.cluster_by_location(spark, sample, str(tmp_path), row_group_rows=200)
    result = maps.search_clustered_points(spark, sample, str(tmp_path))
    assert rows(result) == rows(questions.users_in_box(spark, sample)) != []

    dataset = ds.dataset(tmp_path / "clustered_points")
    assert sum(file.num_row_groups for file in dataset.get_fragments()) > 100
    candidates = clustered.prefilter_by_box(points, 39.916, 116.397, 0.005)
    assert (
        "PushedFilters: [Or(" in get_executed_plan(candidates) and candidates.collect()
    )
    scan = candidates._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < dataset.count_rows() / 10


def make_boxes_df(spark, boxes):
    return spark.createDataFrame(
        boxes, "west double, south double, east double, north double"
    )


@pytest.mark.parametrize("most", [1, 12, 40])
def test_merged_key_ranges_cover_all_boxes_and_keep_largest_gaps(
    spark, tiny_groups, most
):
    rng = random.Random(8)
    boxes = [
        (179.5, 1.0, 190.0, 2.0),
        (-0.001, -0.002, 0.001, 0.002),
        (5.0, 5.0, 5.0, 5.0),
    ]
    for size in [1e-6, 0.004, 0.004, 0.3]:
        west = 116 + rng.random() / 10
        south = 39 + rng.random() / 10
        boxes += [(west, south, west + size, south + 2 * size)] * 2
    boxes_df = make_boxes_df(
        spark, [*boxes, (None, 0.0, 1.0, 1.0), (50.0, 50.0, 40.0, 60.0)]
    )
    merged_ranges = clustered.compute_covering_key_ranges(boxes_df, most)
    for west, south, east, north in boxes:
        for x_frac, y_frac in product(
            [0, 1, *[rng.random() for _ in range(6)]], repeat=2
        ):
            point = west + x_frac * (east - west), south + y_frac * (north - south)
            key, _ = hilbert.encode_cell(0, *map(hilbert.cell, point), hilbert.BITS)
            assert any(low <= key <= high for low, high in merged_ranges)

    def compute_gaps(key_ranges):
        return sorted(
            (curr[0] - prev[1] for prev, curr in pairwise(key_ranges)), reverse=True
        )

    all_gaps = compute_gaps(clustered.compute_covering_key_ranges(boxes_df, 10_000))
    assert 12 < len(all_gaps) < 39 and all_gaps[-1] > 1
    assert compute_gaps(merged_ranges) == all_gaps[: most - 1]


def test_multi_place_search_uses_predicate_pushdown_on_clustered_points(
    spark, sample, tmp_path
):
    points = maps.cluster_by_location(spark, sample, str(tmp_path), row_group_rows=200)
    visits = maps.place_visits(spark, sample, clustered_from=str(tmp_path))
    assert_matches_sql(visits, sample, maps_sql.PLACE_VISITS)

    corners = [(116.392, 39.911), (116.3, 39.98), (116.45, 39.85), (-70.0, -33.0)]
    boxes = make_boxes_df(spark, [(x, y, x + 0.01, y + 0.01) for x, y in corners])
    candidates = clustered.prefilter_by_boxes(points, boxes)
    assert (
        "PushedFilters: [Or(" in get_executed_plan(candidates) and candidates.collect()
    )
    scan = candidates._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < points.count() / 5
    assert clustered.prefilter_by_boxes(points, boxes.limit(0)).isEmpty()


def test_geofence_visits_prune_partitions_using_clustered_points(
    spark, tmp_path, tiny_partitions, monkeypatch
):
    zones = [
        (1, [square(0, 0, 8), square(3, 3, 2)]),
        (2, [square(179, 0, 2)]),
        (3, None),
    ]
    tracks = [[(50, 50), (4, 4)] for _ in range(100)]
    tracks[5], tracks[90] = [(x, 4) for x in (1, 60, 2, 4, 6)], [(-179.5, 1), (-178, 1)]
    source = write_tables(tmp_path, trackpoints=make_trackpoints(tracks), zones=zones)
    maintenance.compact_store(spark, source, source)
    maps.cluster_by_location(spark, source, source)
    scanned_parts = set()
    read_parts = TableStore.read_parts

    def spy_read_parts(store, table, parts):
        scanned_parts.update(parts if table == TRACKPOINTS else [])
        return read_parts(store, table, parts)

    monkeypatch.setattr(TableStore, "read_parts", spy_read_parts)
    visits = maps.geofence_visits(spark, source, clustered_from=source)
    assert_matches_sql(visits, source, maps_sql.ZONE_VISITS)
    assert rows(visits, "place_id", "activity_id") == [(1, 5), (1, 5), (1, 5), (2, 90)]
    assert (
        len(scanned_parts),
        len(TableStore(spark, source).paths(TRACKPOINTS.name)),
    ) == (2, 5)


def test_contours_are_independent_of_tile_size(spark):
    def height_at(x, y):
        return max(round(100 - 7 * math.hypot(x, y)), 0)

    cells = [
        (x, y, height_at(x, y))
        for x, y in product(range(-16, 17), repeat=2)
        if (x, y) != (14, 0)
    ]
    heights = spark.createDataFrame(
        cells, "cell_x bigint, cell_y bigint, height int"
    ).coalesce(1)
    baseline, tiled = (
        contours.trace_contours(heights, 0.005, 20, size) for size in (10**6, 5)
    )
    lines = rows(baseline.lines)
    vertices = rows(baseline.vertices)
    assert_rows_equal(rows(tiled.lines), lines)
    assert_rows_equal(rows(tiled.vertices), vertices)
    assert {line[0]: line[3] for line in lines} == {
        20 * n + 0.5: n > 0 for n in range(5)
    }

    for *line_key, is_closed, n_segments, length_km in lines:
        indices, *coords = zip(
            *sorted(row[3:] for row in vertices if list(row[:3]) == line_key)
        )
        coords = list(zip(*coords))
        assert indices == tuple(range(1, n_segments + 2))
        assert sum(map(km_between, coords, coords[1:])) == pytest.approx(length_km)
        assert (coords[0] == pytest.approx(coords[-1])) == is_closed
        assert doubled_area([(x, y) for y, x in coords]) > 0


def test_user_ranges_match_brute_force_hulls_with_split_groups(
    spark, tmp_path, tiny_groups
):
    rng = random.Random(7)
    circle = [
        (round(1e6 * math.cos(n / 50)), round(1e6 * math.sin(n / 50)))
        for n in range(315)
    ]
    positions_by_user = {
        "busy": [(rng.randint(-20, 20), rng.randint(-20, 20)) for _ in range(900)],
        "round": circle,
        "pacific": [
            (rng.randint(170, 190) * 10**6, rng.randint(-90, 90) * 10**6)
            for _ in range(60)
        ],
        "straight": [(7 * n, -3 * n) for n in range(40)],
        "upright": [(5, n) for n in range(3)],
        "still": [(-1, 2)] * 30,
    }
    user_ids, tracks, expected = [], [], []
    for user, positions in positions_by_user.items():
        coords_deg = [
            ((x - 360e6 if x > 180e6 else x) / 1e6, y / 1e6) for x, y in positions
        ]
        tracks += [coords_deg[n : n + 3] for n in range(0, len(coords_deg), 3)]
        user_ids += [user] * (len(tracks) - len(user_ids))
        hull, latitudes = brute_force.convex_hull(positions), [y for _, y in positions]
        lon_scale = math.cos(math.radians((min(latitudes) + max(latitudes)) / 2e6))
        area = doubled_area(hull) / 2e12 * 111.195**2 * lon_scale
        expected += [(user, n, x, y, area) for n, (x, y) in enumerate(hull, 1)]
    activities = [(n, user, *[None] * 4) for n, user in enumerate(user_ids)]
    source = write_tables(
        tmp_path, activities=activities, trackpoints=make_trackpoints(tracks)
    )
    result = ranges.user_ranges(*read_tables(spark, source, ACTIVITIES, TRACKPOINTS))
    assert_rows_equal(rows(result), expected)


def test_user_range_excludes_spikes_and_is_saved_as_polygon(spark, tmp_path):
    tracks = [[(0, 0), (1, 0), (150, 0), (1, 1), (0.5, 0.5), (0, 1), (0, 95)], [(9, 9)]]
    activities = [(n, user, *[None] * 4) for n, user in enumerate(["010", None])]
    source = write_tables(
        tmp_path, activities=activities, trackpoints=make_trackpoints(tracks)
    )
    assert maps.user_ranges(spark, source, source).count() == 4
    (saved,) = spark.read.parquet(f"{source}/user_ranges").collect()
    assert saved == ("010", pytest.approx(111.195**2, rel=1e-4), [square(0, 0, 1)])


@pytest.mark.parametrize("job", [maps.geofence_visits, maps.user_ranges])
def test_empty_tables(spark, nothing, job):
    assert job(spark, nothing).isEmpty()
