"""Tests for jobs on small synthetic inputs with hand-calculated expected results."""

import math
from datetime import timedelta

import pytest

from tests.datasets import HEADER, LABEL_HEADER, label_line, track_line, write_tables
from tests.support import assert_rows_equal, at, rows
from waytrace.operators.journeys import summarise_journeys
from waytrace.plans import maintenance, maps, networks, raw_files, tracks, trips

# A Thursday.
NOON = at("2008-05-01 12:00:00")
KM_PER_DEGREE = math.radians(6371)


def t(seconds):
    return NOON + timedelta(seconds=seconds)


def point(point_id, activity_id, seconds, latitude=0.0, longitude=0.0, altitude=0):
    return point_id, activity_id, latitude, longitude, altitude, t(seconds)


def activity(activity_id, user_id="a", mode=None, start=0, end=0):
    return activity_id, user_id, mode, t(start), t(end), None


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        assert_rows_equal(rows(job(spark, write_tables(tmp_path, **tables))), expected)

    return assert_job_output


def test_smoothing_applies_kalman_gain_and_resets_at_antimeridian(expect):
    # After 100 seconds the variance is 100 + 900, so the gain is 1000 / 1100.
    points = [
        point(1, 1, 0, 0.0, 1.0),
        point(2, 1, 100, 1.1, 1.0),
        point(3, 1, 101, 5.0, -180.0),
    ]
    expected = [(1, 1, 0.0, 1.0), (2, 1, 1.0, 1.0), (3, 1, 5.0, -180.0)]
    expect(tracks.smooth_tracks, expected, trackpoints=points)


def test_altitude_interpolation_truncates_toward_zero_and_fills_edges_with_nearest(
    expect,
):
    points = [
        point(n, 1, n, altitude=a)
        for n, a in enumerate([None, -10, -777, None, 0, -900])
    ]
    filled = [(-10, True), (-10, False), (-6, True), (-3, True), (0, False), (0, True)]
    expected = [*[(n, 1, *row) for n, row in enumerate(filled)], (9, 2, None, False)]
    points.append(point(9, 2, 0, altitude=-777))
    expect(tracks.fill_missing_altitudes, expected, trackpoints=points)


def test_splits_at_gaps_of_at_least_six_minutes(expect):
    points = [point(1, 1, 0), point(2, 1, 359, 1.0), point(3, 1, 719, 3.0)]
    expected = [(1, 1, t(0), t(359), 2, KM_PER_DEGREE), (1, 2, t(719), t(719), 1, 0.0)]
    expect(tracks.split_at_gaps, expected, trackpoints=points)


def test_duration_is_split_into_hourly_buckets(expect):
    activities = [
        activity(1, "a", "Bus", 3000, 4000),
        activity(2, "b", "bus", 0, 3600),
        activity(3),
    ]
    expect(
        trips.weekly_rhythm,
        [("bus", 4, 12, 4200, 2), ("bus", 4, 13, 400, 1)],
        activities=activities,
    )


def test_transfers_require_two_modes_within_half_an_hour(expect):
    activities = [activity(1, "a", "walk", 0, 10), activity(2, "a", "bus", 1810, 2000)]
    activities += [activity(3, "a", "walk", 3801, 3900)]
    activities += [activity(4, "b", "walk", 0, 10), activity(5, "b", "BUS", 10, 20)]
    activities += [activity(6, "b", None, 30, 40), activity(7, "b", "car", 50, 60)]
    expect(trips.mode_transfers, [("walk", "bus", 2, 2, 900.0)], activities=activities)


def test_adjacent_activities_do_not_overlap(expect):
    intervals = [(0, 100), (60, 120), (120, 130)]
    activities = [
        activity(n, "a", None, *interval) for n, interval in enumerate(intervals)
    ]
    expect(trips.overlapping_activities, [("a", 3, 2, 170, 130)], activities=activities)


def test_place_bounding_boxes_exclude_boundary_and_can_overlap(expect):
    expect(
        maps.place_visits,
        [(1, 2, 2, 1, t(0), t(9)), (2, 3, 2, 1, t(0), t(20)), (3, 0, 0, 0, None, None)],
        places=[
            (1, "", "", 0.0, 0.0, 0.5),
            (2, "", "", 0.0, 0.0, 1.0),
            (3, "", "", 9.0, 9.0, 1.0),
        ],
        activities=[activity(1), activity(2, None)],
        trackpoints=[
            point(1, 1, 0),
            point(2, 1, 20, 0.5),
            point(3, 2, 9),
            point(4, 77, 30),
        ],
    )


def test_finds_nearest_place_across_antimeridian(expect):
    places = [
        (n, "", "", 0.0, lon, 0.1) for n, lon in enumerate([177.0, -179.5, -179.5])
    ]
    points = [point(1, 1, 9, 0.0, 177.0), point(2, 1, 0, 0.0, 179.5)]
    expect(
        maps.nearest_place,
        [(1, 2, 1, KM_PER_DEGREE)],
        places=places,
        trackpoints=points,
    )


def test_cell_speed_is_median_of_steps_starting_in_cell(expect):
    # Stationary, then 0.01 degrees in 36 seconds (one degree per hour), then a gap.
    points = [
        point(1, 1, 0),
        point(2, 1, 36),
        point(3, 1, 72, 0.01),
        point(4, 1, 432, 0.02),
    ]
    expected = [(0, 0, 12, 2, KM_PER_DEGREE / 2)]
    expect(
        maps.cell_speeds,
        expected,
        activities=[activity(1, mode="Taxi")],
        trackpoints=points,
    )


def test_diagonally_adjacent_dense_cells_form_one_region(expect):
    coords = [0.0005] * 3 + [0.0015] * 4 + [0.0025] * 2 + [0.0035] * 3
    points = [point(n, n // 2, 0, degrees, degrees) for n, degrees in enumerate(coords)]
    expected = [(0, 0, 3, 0, 0, 2, 7), (1, 1, 4, 0, 0, 2, 7), (3, 3, 3, 3, 3, 1, 3)]
    expect(networks.hotspot_regions, expected, trackpoints=points)


def test_pagerank_of_cell_with_only_outgoing_edges(expect):
    # Each iteration updates the source's rank s to 0.075 + 0.425 * (1 - s), tending to 0.5 / 1.425.
    source_rank = 0.5 / 1.425 + (0.5 - 0.5 / 1.425) * 0.425**20
    points = [point(1, 1, 0), point(2, 1, 9, 0.015)]
    expect(
        networks.rank_locations,
        [(0, 0, source_rank), (0, 1, 1 - source_rank)],
        trackpoints=points,
    )


def test_companion_groups_require_two_days_and_are_transitive(expect):
    users_by_day = ["ab", "ab", "bc", "bc", "cd"]
    visits = list(
        enumerate(
            (day, user) for day, users in enumerate(users_by_day) for user in users
        )
    )
    expect(
        networks.companion_groups,
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
        activities=[activity(n, user) for n, (_, user) in visits],
        trackpoints=[point(n, n, day * 86400) for n, (day, _) in visits],
    )


def test_encounter_across_midnight_is_assigned_to_earlier_day(expect):
    midnight = 43200
    times = {
        "a": (0, midnight + 5),
        "b": (0, midnight - 5),
        "c": (0, midnight),
        "d": (0, midnight),
    }
    expect(
        networks.companion_groups,
        [("a", "a", 1), ("b", "b", 1), ("c", "c", 2), ("d", "c", 2)],
        activities=[activity(n, user) for n, user in enumerate(times)],
        trackpoints=[
            point(2 * n + i, n, pair[i], latitude=float(n // 2))
            for n, pair in enumerate(times.values())
            for i in (0, 1)
        ],
    )


def test_each_logger_fault_is_counted_once(expect):
    points = [
        point(1, 1, 0),
        point(2, 1, 10),
        point(3, 1, 10),
        point(4, 1, 5, altitude=-777),
    ]
    points += [point(5, 1, 6, 99.0), point(6, 1, 365), point(7, 1, 385, 1.0)]
    expected = [("a", 7, 1, 1, 1, 1, 1, 1, 15.0)]
    expect(
        maintenance.recording_quality,
        expected,
        activities=[activity(1)],
        trackpoints=points,
    )


def test_mode_plausibility_returns_row_per_activity_even_if_unknown(expect):
    modes = ["Boat", "airplane", "sledge", None, "walk"]
    points = [point(2 * n + i, n, 36 * i, 0.01 * i) for n in range(4) for i in (0, 1)]
    expected = [("boat", 80, 1.0, True), ("airplane", 1200, 0.0, False)]
    expected += [
        ("sledge", None, None, None),
        (None, None, None, None),
        ("walk", 9, None, None),
    ]
    expect(
        maintenance.mode_plausibility,
        [(n, "a", *row) for n, row in enumerate(expected)],
        activities=[activity(n, mode=mode) for n, mode in enumerate(modes)],
        trackpoints=points,
    )


def test_radius_of_gyration_is_half_earth_radius_for_endpoints_60_degrees_apart(expect):
    points = [point(1, 1, 0), point(2, 1, 9, 0.0, 60.0)]
    expected = [("a", 2, 2, 1.0, 6371 / 2)]
    expect(
        trips.mobility_metrics, expected, activities=[activity(1)], trackpoints=points
    )


def trip(activity_id, seconds, *longitudes):
    """Build trackpoints along the equator at intervals of ``seconds``."""
    return [
        point(10 * activity_id + n, activity_id, n * seconds, 0.0, x)
        for n, x in enumerate(longitudes)
    ]


def test_whole_hours_are_truncated_toward_zero_per_activity(expect):
    activities = [
        activity(1, "a", end=5400),
        activity(2, "a", end=5400),
        activity(3, None, end=-1800),
    ]
    expect(trips.yearly_totals, [(2008, 3, 1, 2, 2.5)], activities=activities)


def test_only_bridged_distance_includes_gaps_between_activities(expect):
    later_points = [point(20, 2, 50, 0.0, 4.0), point(21, 2, 60, 0.0, 6.0)]
    expect(
        trips.distance_by_user_mode_year,
        [("a", "bus", 2008, 4, 6 * KM_PER_DEGREE, 3 * KM_PER_DEGREE)],
        activities=[activity(1, mode="Bus"), activity(2, mode="bus"), activity(3)],
        trackpoints=[*trip(1, 10, 0.0, 1.0), *later_points, *trip(3, 10, 0.0, 9.0)],
    )


def test_user_profile_reports_longest_streak_and_breaks_mode_ties_alphabetically(
    expect,
):
    day_modes = [(0, "walk"), (0, "Walk"), (1, "bus"), (2, "bus"), (4, None)]
    expect(
        trips.user_profiles,
        [("a", 5, 4, 3, 2 * KM_PER_DEGREE, "bus"), ("b", 0, 0, 0, 0.0, None)],
        users=[("a", True), ("b", None)],
        activities=[
            activity(n, "a", mode, day * 86400)
            for n, (day, mode) in enumerate(day_modes)
        ],
        trackpoints=trip(1, 10, 0.0, 1.0, 0.0),
    )


def test_mode_share_is_computed_by_trip_count_and_by_distance(expect):
    may = NOON.date()
    expect(
        trips.monthly_mode_share,
        [
            (may, "bus", 1, 3 * KM_PER_DEGREE, 0.25, 0.75),
            (may, "walk", 3, KM_PER_DEGREE, 0.75, 0.25),
        ],
        activities=[
            activity(n, mode=mode) for n, mode in enumerate(["bus", *["walk"] * 3])
        ],
        trackpoints=trip(0, 10, 0.0, 3.0) + trip(1, 10, 0.0, 1.0),
    )


def test_flows_are_directed_and_report_median_duration(expect):
    outbound = trip(0, 100, 0.005, 0.015) + trip(1, 300, 0.005, 0.015)
    expect(
        maps.origin_destination_flows,
        [(0, 0, 1, 0, 2, 1, 200.0), (1, 0, 0, 0, 1, 1, 50.0)],
        activities=[activity(n) for n in range(4)],
        trackpoints=outbound + trip(2, 50, 0.015, 0.005) + trip(3, 0, 0.005),
    )


def test_frequent_locations_break_ties_by_westernmost_cell(expect):
    expect(
        maps.frequent_locations,
        [("a", 1, 0, 0, 3, 0.5), ("a", 2, -1, 0, 1, 1 / 6), ("a", 3, 1, 0, 1, 1 / 6)],
        activities=[activity(n) for n in range(3)],
        trackpoints=[
            p
            for n, x in enumerate([0.025, 0.015, -0.005])
            for p in trip(n, 9, 0.005, x)
        ],
    )


def test_travel_times_use_lower_median_and_only_adjacent_cells(expect):
    def make_trip(activity_id, seconds, *longitudes):
        return [
            (*row[:2], 39.916, *row[3:])
            for row in trip(activity_id, seconds, *longitudes)
        ]

    points = make_trip(1, 30, 116.397, 116.405) + make_trip(
        2, 50, 116.397, 116.405, 116.415, 116.445
    )
    expected = [(11639, 3991, 0), (11640, 3991, 30), (11641, 3991, 80)]
    expect(networks.travel_time_map, expected, trackpoints=points)


def test_activity_audit_returns_one_row_per_issue(expect):
    expect(
        maintenance.audit_activity_bounds,
        [(2, "reversed"), (2, "start_differs"), (2, "end_differs"), (3, "no_points")],
        activities=[activity(1, end=10), activity(2, start=10), activity(3)],
        trackpoints=trip(1, 10, 0.0, 0.0) + trip(2, 10, 0.0, 0.0),
    )


def test_inventory_includes_orphaned_points(expect):
    expect(
        maintenance.user_inventory,
        [("a", 2, 2, 2, 11), (None, 0, 1, None, 70)],
        activities=[activity(1), activity(2)],
        trackpoints=trip(1, 10, 0.0, 0.0) + trip(7, 0, 0.0),
    )


def test_journey_main_mode_has_greatest_total_distance(spark):
    commute = [("walk", 0, 60, 0.5), ("bus", 60, 100, 2.0), ("train", 110, 200, 3.0)]
    commute += [("bus", 200, 300, 2.0), ("walk", 300, 330, 0.5)]
    legs_by_file = {
        "commute": commute,
        "stroll": [("walk", 0, 9, 1.0)],
        "unknown": [(None, 0, 9, 1.0)],
    }
    legs_df = spark.createDataFrame(
        [
            ("a", name, mode, t(start), t(end), km)
            for name, legs in legs_by_file.items()
            for mode, start, end, km in legs
        ],
        """user_id string, source_file string, transportation_mode string,
        start_date_time timestamp_ntz, end_date_time timestamp_ntz, distance_km double""",
    )
    assert rows(summarise_journeys(legs_df)) == [
        ("a", "commute", t(0), t(330), 8.0, 5, "bus", 2, 60, 30),
        ("a", "stroll", t(0), t(9), 1.0, 1, "walk", 0, None, None),
        ("a", "unknown", t(0), t(9), 1.0, 1, None, 0, None, None),
    ]


VALID_LINES = [
    track_line(t(0), 0.005, 0.005, 10),
    track_line(t(60), 0.005, 0.005, -777),
]
RAW_TRACK_FILES = {
    ("001", "a.plt"): VALID_LINES,
    ("001", "b.plt"): [track_line(t(90), 0.005, 0.005, 40)],
    ("001", "c.plt"): [],
    ("001", "d.PLT"): VALID_LINES,
    ("999", "e.plt"): [f" {line}\r" for line in VALID_LINES],
}


LABELS = [(0, 100, "Walk"), (50, 400, "bus"), (400, 500, "car"), (0, 100, "walk")]
FILES = {"exact.plt": (0, 100), "late.plt": (300, 450), "lone.plt": (900, 910)}

LABEL_RESULTS = {
    raw_files.match_labels_exactly: [("a", "exact.plt", t(0), t(100), "walk")],
    raw_files.match_labels_by_overlap: [
        ("a", "exact.plt", 2, "walk", 100, 1.0),
        ("a", "late.plt", 3, "bus", 100, 100 / 150),
        ("a", "lone.plt", None, None, 0, 0.0),
    ],
    raw_files.label_points_by_interval: [
        ("a", "exact.plt", 7, t(0), 2, "walk"),
        ("a", "exact.plt", 8, t(100), 2, "walk"),
        ("a", "late.plt", 7, t(300), 3, "bus"),
        ("a", "late.plt", 8, t(450), 4, "car"),
        ("a", "lone.plt", 7, t(900), None, None),
        ("a", "lone.plt", 8, t(910), None, None),
    ],
    raw_files.label_conflicts: [
        ("a", 2, "walk", 1, 3),
        ("a", 3, "bus", 2, 2),
        ("a", 5, "walk", 1, 3),
    ],
    raw_files.label_coverage: [("a", None, True, 4, 3, 1), ("b", True, False, 0, 0, 0)],
}


@pytest.mark.parametrize("job", LABEL_RESULTS)
def test_label_jobs_for_single_user(expect, job):
    labels = [
        LABEL_HEADER,
        *[label_line(t(start), t(end), mode) for start, end, mode in LABELS],
    ]
    expect(
        job,
        LABEL_RESULTS[job],
        label_lines=[("a", *line) for line in enumerate(labels, 1)],
        track_lines=[
            ("a", name, *line)
            for name, times in FILES.items()
            for line in enumerate([*HEADER, *map(track_line, map(t, times))], 1)
        ],
        labeled_ids=[(" a ",)],
        users=[("b", True)],
    )
