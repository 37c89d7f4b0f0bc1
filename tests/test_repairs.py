"""Test time order repair, climbs and label alignment against brute force, on synthetic data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests import brute_force, datasets
from tests.datasets import HEADER, LABEL_HEADER, label_line, track_line, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, at, rows, settings
from waytrace.plans import raw_files, tracks, tracks_sql
from waytrace.primitives.assignment import assign
from waytrace.primitives.chains import mark_longest_subsequence
from waytrace.primitives.sizing import MAX_GROUP_ROWS
from waytrace.schema import TRACKPOINTS
from waytrace.sources.store import TableStore

NOON = at("2008-03-08 12:00:00")

deterministic_settings = trials(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def later(seconds):
    return NOON + timedelta(seconds=seconds)


@deterministic_settings
@given(st.lists(st.integers(-5, 5), min_size=1))
def test_selects_first_longest_non_decreasing_subsequence(values):
    indices = np.flatnonzero(mark_longest_subsequence(np.array(values)))
    assert indices.tolist() == brute_force.longest_non_decreasing_indices(values)


def test_repair_keeps_or_quarantines_every_point_unchanged(spark, awkward, tmp_path):
    points = datasets.make_edge_case_tables()["trackpoints"]
    actual = rows(tracks.repair_time_order(spark, awkward, str(tmp_path)))
    assert_rows_equal(actual, brute_force.expected_order_repairs(points))
    tables = tracks.ORDERED_POINTS, tracks.MISORDERED_POINTS
    ordered_df, quarantined_df = map(TableStore(spark, str(tmp_path)).read, tables)
    assert set(rows(ordered_df, "status")) == {("kept",)}
    assert_rows_equal(
        rows(ordered_df.union(quarantined_df), *TRACKPOINTS.columns), points
    )


def test_repair_is_exact_when_long_tracks_are_split_into_blocks(
    spark, tmp_path, tiny_groups
):
    rng = random.Random(1)
    jittered = [n + rng.choice([0, 0, 0, -3, -8]) for n in range(200)]
    track_times = [
        jittered,
        jittered[::-1],
        [*range(40), *range(40)],
        [5] * 60 + [4],
        [99, *range(70), 0],
    ]
    track_times += [
        [rng.randrange(spread) for _ in range(95)] for spread in (2, 9, 30, 500)
    ]
    track_times += [
        [*range(60, 90), *range(30, 60), *range(30)],
        list(range(60)),
        [2, 1],
        [1, 3, 2],
    ]
    records = [
        (n, None, None, None, later(s))
        for n, times in enumerate(track_times)
        for s in times
    ]
    points = [(point_id, *record) for point_id, record in enumerate(records, -300)]
    result_df = tracks.repair_time_order(
        spark, write_tables(tmp_path, trackpoints=points)
    )
    assert_rows_equal(rows(result_df), brute_force.expected_order_repairs(points))


def write_altitude_profiles(base_dir, profiles):
    records = [
        (n, None, None, altitude, None)
        for n, profile in enumerate(profiles)
        for altitude in profile
    ]
    return write_tables(
        base_dir, trackpoints=[(n, *record) for n, record in enumerate(records)]
    )


def test_descent_below_threshold_does_not_end_climb(spark, tmp_path):
    source = write_altitude_profiles(tmp_path, [[0, 50, 40, -777, 90, 60, 60, 95, 95]])
    assert rows(tracks.find_climbs(spark, source)) == [
        (0, 0, 4, 90, 4),
        (0, 6, 7, 35, 2),
    ]
    assert rows(tracks.find_climbs(spark, source, threshold=31)) == [(0, 0, 7, 95, 7)]


@pytest.mark.parametrize("block_rows", [1, 3, 17, 1000])
def test_climbs_are_independent_of_block_size(spark, tmp_path, block_rows):
    rng = np.random.default_rng(2)
    random_walks = [
        5 * rng.integers(-max_step, max_step + 1, 150).cumsum()
        for max_step in (1, 2, 3, 5, 9) * 3
    ]
    oscillating = [(-1) ** n * abs(n - 20) for n in range(45)]
    source = write_altitude_profiles(
        tmp_path,
        [*[walk.tolist() for walk in random_walks], oscillating, range(99), [7] * 40],
    )
    with settings(spark, {MAX_GROUP_ROWS: block_rows}):
        assert_matches_sql(
            tracks.find_climbs(spark, source), source, tracks_sql.FIND_CLIMBS
        )


@deterministic_settings
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 4), st.integers(5, 9)), st.integers(0, 9), min_size=1
    ),
    st.lists(st.integers(1, 3), min_size=10, max_size=10),
)
def test_assign_finds_min_cost_maximum_matching(costs, capacities):
    flows = assign(
        [[a, capacities[a], b, capacities[b], cost] for (a, b), cost in costs.items()]
    )
    for node, capacity in enumerate(capacities):
        assert sum(flow for edge, flow in zip(costs, flows) if node in edge) <= capacity
    expanded_costs = {
        ((a, m), (b, n)): cost
        for (a, b), cost in costs.items()
        for m in range(capacities[a])
        for n in range(capacities[b])
    }
    assert (
        sum(flows),
        np.dot(flows, list(costs.values())),
    ) == brute_force.min_cost_matching(expanded_costs)


def write_raw_tables(base_dir, files, labels):
    track_lines = [
        (user, name, *line)
        for user, user_files in files.items()
        for name, span in user_files.items()
        for line in enumerate([*HEADER, *map(track_line, span)], 1)
    ]
    label_lines = [(user, 1, LABEL_HEADER) for user in labels] + [
        (user, line_no, label_line(*span, f"Mode {line_no}"))
        for user, user_labels in labels.items()
        for line_no, span in user_labels.items()
    ]
    return write_tables(base_dir, track_lines=track_lines, label_lines=label_lines)


@pytest.mark.parametrize("limits", [[], ["tiny_groups", "no_broadcasts"]])
def test_alignment_recovers_clock_offsets_without_reusing_labels(
    spark, tmp_path, request, limits
):
    for fixture_name in limits:
        request.getfixturevalue(fixture_name)
    rng = random.Random(3)
    offsets = {"east": 8 * 3600, "west": -50_400, "crowded": 900, "home": 0}
    files = {"silent": {"a.plt": (NOON, later(60))}}
    labels = {"silent": {}}
    for user, offset in offsets.items():
        starts = [
            rng.randrange(1200 if user == "crowded" else 10**6) for _ in range(25)
        ]
        trips = [(start, start + rng.randrange(600, 1400)) for start in starts]
        trips += trips[:1] * 30
        label_spans = [
            [t - offset + rng.randint(-330, 330) for t in trip] for trip in trips[3:28]
        ]
        label_spans += [[t - offset for t in trips[0]]] * rng.choice([4, 40])
        rng.shuffle(label_spans)
        files[user] = {
            f"{n}.plt": tuple(map(later, trip)) for n, trip in enumerate(trips)
        }
        labels[user] = {
            n: tuple(map(later, span)) for n, span in enumerate(label_spans, 2)
        }
    files["tied"] = {"a.plt": (NOON, later(60))}
    labels["tied"] = {
        n: (later(s), later(s + 60)) for n, s in enumerate([-900, 900, 1800], 2)
    }

    source = write_raw_tables(tmp_path, files, labels)
    actual = rows(raw_files.align_label_clocks(spark, source, source))
    for user in files:
        user_matches = {row[1]: row[2:4] for row in actual if row[0] == user}
        brute_force.assert_aligned(files[user], labels[user], user_matches)
    assert all(mode == (line_no and f"mode {line_no}") for *_, line_no, mode in actual)

    offsets |= {"tied": -900, "silent": None}
    report = rows(spark.read.parquet(f"{source}/pairing_report"))
    assert {row[0]: row[1] for row in report} == offsets
    assert all(
        paired + unpaired == len(files[user]) for user, _, paired, unpaired in report
    )
    for label in spark.read.parquet(f"{source}/corrected_labels").collect():
        start, _ = labels[label.user_id].pop(label.line_no)
        assert (label.start_date_time - start).total_seconds() == offsets[label.user_id]
    assert not any(labels.values())


@pytest.mark.parametrize(
    "job", [tracks.repair_time_order, raw_files.align_label_clocks]
)
def test_empty_tables(spark, nothing, job):
    assert job(spark, nothing).isEmpty()
