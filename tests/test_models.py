"""Tests for the ML jobs: holdout accuracy and recovery of known patterns in synthetic tracks."""

import itertools
import random
from collections import Counter
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tests.datasets import HEADER, LABEL_HEADER, label_line, track_line, write_tables
from tests.support import assert_rows_equal, at, km_between, rows, settings
from waytrace.models import segments
from waytrace.operators import streets
from waytrace.plans import learning, networks
from waytrace.schema import ACTIVITIES, TRACKPOINTS
from waytrace.sources.store import read_tables

MORNING = at("2008-05-01 08:00:00")
KM_PER_DEGREE = 111.195

PREDICTORS = [
    learning.infer_transport_mode,
    learning.predict_trip_duration,
    learning.predict_destination,
]


def metrics(spark, target):
    return spark.read.parquet(f"{target}/metrics").first()


def write_trip_store(root, trips):
    """Write a table store from trips given as (user, mode, start, seconds per step, positions)."""
    point_ids = itertools.count(1)
    return write_tables(
        root,
        activities=[(n, *trip[:3], None, None) for n, trip in enumerate(trips, 1)],
        trackpoints=[
            (
                next(point_ids),
                n,
                *position,
                0,
                start + timedelta(seconds=step_seconds * step),
            )
            for n, (_, _, start, step_seconds, positions) in enumerate(trips, 1)
            for step, position in enumerate(positions)
        ],
    )


def test_mode_classifier_is_accurate_reloadable_and_deterministic(
    spark, sample, tmp_path
):
    predictions = rows(learning.infer_transport_mode(spark, sample, str(tmp_path)))
    is_correct = [
        actual == predicted
        for _, fold, actual, predicted in predictions
        if fold == "test"
    ]
    scores = metrics(spark, tmp_path)
    assert scores.accuracy == pytest.approx(np.mean(is_correct))
    assert scores.accuracy > scores.baseline_accuracy + 0.4
    assert {row[3] for row in predictions} <= {
        row[2] for row in predictions if row[1] == "train"
    }
    assert all(
        (fold == "unlabeled") == (actual is None) for _, fold, actual, _ in predictions
    )
    assert (
        rows(learning.infer_transport_mode(spark, sample, model_from=str(tmp_path)))
        == predictions
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.waytrace.maxGroupRows": 100}
    ):
        assert rows(learning.infer_transport_mode(spark, sample)) == predictions


def test_mode_classifier_predicts_minority_classes(spark, tmp_path):
    def make_trip(mode_id):
        path = [
            (40 + step * 3 * 1.4**mode_id / 360 / KM_PER_DEGREE, 116.0)
            for step in range(5)
        ]
        return "001", f"mode {mode_id}", MORNING, 10, path

    trips = [make_trip(mode_id) for mode_id in range(15) for _ in range(20 - mode_id)]
    predictions = rows(
        learning.infer_transport_mode(spark, write_trip_store(tmp_path, trips))
    )
    assert all(actual == predicted for _, _, actual, predicted in predictions)


def test_owner_classifier_beats_majority_class_baseline(spark, large_sample, tmp_path):
    predictions = rows(learning.infer_track_owner(spark, large_sample, str(tmp_path)))
    scores = metrics(spark, tmp_path)
    assert scores.accuracy > scores.baseline_accuracy + 0.3
    assert {row[3] for row in predictions} <= {
        row[2] for row in predictions if row[1] == "train"
    }


def test_owner_is_identified_from_single_training_trip(spark, tmp_path):
    def make_trip(user, latitude):
        return user, None, MORNING, 60, [(latitude, 1.0), (9.0, 9.0)]

    trips = [
        make_trip("rare", 1.0),
        make_trip(None, 1.0),
        *[make_trip("busy", 2.0)] * 6,
    ]
    predictions = rows(
        learning.infer_track_owner(spark, write_trip_store(tmp_path, trips))
    )
    assert predictions[1] == (2, "unowned", None, "rare")


def test_recommendations_beat_popularity_baseline(spark, large_sample, tmp_path):
    recommendations = learning.recommend_places(
        spark, large_sample, str(tmp_path)
    ).toPandas()
    scores = metrics(spark, tmp_path)
    assert recommendations.hit.sum() == scores.n_hits > 1.2 * scores.n_baseline_hits
    for _, user_recs in recommendations.sort_values("suggestion_no").groupby("user_id"):
        assert (
            user_recs.suggestion_no.tolist() == [1, 2, 3, 4, 5]
            and user_recs.place_id.is_unique
        )
        assert user_recs.score.is_monotonic_decreasing


def test_recommendations_exclude_visited_places_without_holdout_leakage(
    spark, tmp_path
):
    visits = [("a", 1, 1), ("a", 3, 1), ("b", 1, 1), ("b", 4, 5), ("c", 2, 5)]
    store = write_tables(
        tmp_path,
        places=[(n, "", "", float(n), 0.0, 0.1) for n in range(1, 5)],
        activities=[(n, user, *[None] * 4) for n, (user, _, _) in enumerate(visits)],
        trackpoints=[
            (n, n, float(place), 0.0, 0, MORNING.replace(day=day))
            for n, (_, place, day) in enumerate(visits)
        ],
    )
    recommendations = rows(learning.recommend_places(spark, store).drop("score"))
    assert recommendations == [
        *[("a", 1, 2, False), ("a", 2, 4, False)],
        *[("b", 1, 3, False), ("b", 2, 2, False), ("b", 3, 4, True)],
    ]


def test_duration_model_beats_median_baseline(spark, large_sample, tmp_path):
    predictions = learning.predict_trip_duration(spark, large_sample, str(tmp_path))
    scores = metrics(spark, tmp_path)
    assert scores.median_error_seconds < 0.8 * scores.baseline_error_seconds
    assert all(
        0 <= seconds < 1e6 for (seconds,) in rows(predictions, "predicted_seconds")
    )


def test_destination_model_beats_most_frequent_cell_baseline(
    spark, large_sample, tmp_path
):
    predictions = learning.predict_destination(spark, large_sample, str(tmp_path))
    scores = metrics(spark, tmp_path)
    assert scores.hit_rate > scores.baseline_hit_rate + 0.15
    assert predictions.dropna().count() == predictions.count()


@pytest.mark.parametrize(
    "job, learned", list(zip(PREDICTORS, ["bus", pytest.approx(60), 100]))
)
def test_models_fit_on_training_rows_only(spark, tmp_path, job, learned):
    test_trip = (
        None,
        "boat",
        at("2008-05-10 08:00:00"),
        9000,
        [(5.0, 5.0), (6.0, 6.0)],
    )
    train_trip = ("001", "Bus", MORNING, 60, [(1.0, 1.0), (1.001, 1.0)])
    assert [
        row[-1]
        for row in rows(job(spark, write_trip_store(tmp_path / "a", [test_trip])))
    ] == [None]
    predictions = rows(
        job(spark, write_trip_store(tmp_path / "b", [test_trip, train_trip]))
    )
    assert [(row[1], row[-1]) for row in predictions] == [
        ("test", learned),
        ("train", learned),
    ]


def test_user_segments_are_compact_and_non_empty(spark, large_sample, tmp_path):
    assignments = learning.segment_users(spark, large_sample, str(tmp_path))
    profiles = segments.build_user_profiles(
        *read_tables(spark, large_sample, ACTIVITIES)
    ).join(assignments, "user_id")
    matrix = np.array(rows(profiles, "segment", *segments.SHARE_COLUMNS))
    labels = matrix[:, 0].astype(int)
    shares = matrix[:, 1:]
    saved_segments = np.array(rows(spark.read.parquet(f"{tmp_path}/segments")))
    assert (
        saved_segments[:, 1].tolist() == np.bincount(labels).tolist()
        and len(saved_segments) == 5
    )
    sq_distances = ((shares[:, None] - saved_segments[:, 2:]) ** 2).sum(axis=2)
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.99
    assert (
        sq_distances.min(axis=1).sum()
        <= 0.6 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("n_profiles", [1, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(
    spark, tmp_path, n_profiles
):
    modes = ["walk"] * 50 + list(segments.MAIN_MODES[:n_profiles])
    activities = [(n, str(n), mode, None, None, None) for n, mode in enumerate(modes)]
    assignments = learning.segment_users(
        spark, write_tables(tmp_path, activities=activities)
    )
    assert {segment for (segment,) in rows(assignments, "segment")} == set(
        range(min(n_profiles, 5))
    )


def test_injected_anomalies_are_flagged_as_outliers(spark, tmp_path):
    rng = random.Random(2)

    def make_commute(day, hour_offset=0, step_seconds=60, lon_offset=0.0):
        start = MORNING + timedelta(
            days=day, hours=hour_offset, minutes=rng.randrange(20)
        )
        path = [(40.0 + 0.004 * step, 116.005 + lon_offset) for step in range(20)]
        return "001", "bus", start, step_seconds + rng.randrange(8), path

    normal_trips = [make_commute(day) for day in range(40)]
    outliers = [
        make_commute(41, lon_offset=0.3),
        make_commute(42, hour_offset=-5),
        make_commute(43, step_seconds=15),
    ]
    scored_trips = learning.unusual_trips(
        spark, write_trip_store(tmp_path, normal_trips + outliers)
    )
    flagged = rows(scored_trips.dropna(subset="reason"), "activity_id", "reason")
    assert (
        flagged == [(41, "route"), (42, "timing"), (43, "speed")]
        and scored_trips.count() == 43
    )


def test_outlier_scores_are_null_only_with_too_few_points(spark, tmp_path):
    paths = [[(1.0, 1.0), (1.01, 1.0)], [(1.0, 1.0)], []]
    trips = [
        (user, None, MORNING, 60, path) for user in ("001", None) for path in paths
    ]
    scored_trips = rows(
        learning.unusual_trips(spark, write_trip_store(tmp_path, trips))
    )
    null_mask = [[score is None for score in row[4:8]] for row in scored_trips]
    assert null_mask == [[False] * 4, [False, False, True, False], [True] * 4] * 2


@pytest.mark.parametrize("split", [False, True])
def test_unlabelled_track_is_segmented_into_legs(request, spark, tmp_path, split):
    if split:
        request.getfixturevalue("tiny_groups")
    rng = random.Random(4)
    track_lines = []
    labels = [LABEL_HEADER]
    speeds = {"walk": [4, 5, 6], "bus": [0, 25, 35, 45]}
    for day in range(13):
        timestamp, latitude, lines = MORNING + timedelta(days=day), 40.0, list(HEADER)
        for mode in ("walk", "bus", "walk"):
            start = timestamp + timedelta(seconds=1)
            for _ in range(30):
                timestamp += timedelta(seconds=30)
                latitude += rng.choice(speeds[mode]) / 120 / KM_PER_DEGREE
                lines.append(track_line(timestamp, round(latitude, 6)))
            if day:
                labels.append(label_line(start, timestamp, mode))
        track_lines += [("001", f"{day}.plt", *line) for line in enumerate(lines, 1)]
    label_lines = [("001", *line) for line in enumerate(labels, 1)]
    source = write_tables(tmp_path, track_lines=track_lines, label_lines=label_lines)

    legs = learning.detect_mode_changes(spark, source, source, diaries=False)
    actual = rows(
        legs.where("source_file = '0.plt'"), "leg_no", "predicted_mode", "n_points"
    )
    assert [row[:2] for row in actual] == [(1, "walk"), (2, "bus"), (3, "walk")]
    assert sum(row[2] for row in actual) == 90 and all(
        abs(row[2] - 30) <= 2 for row in actual
    )
    scores = metrics(spark, source)
    assert scores.accuracy > 0.95 and scores.n_cuts == scores.n_changes == 4
    assert scores.cut_precision == scores.cut_recall == 1


def test_legs_are_independent_of_file_splitting(spark, sample, tmp_path):
    expected = rows(learning.detect_mode_changes(spark, sample, str(tmp_path)))
    with settings(spark, {"spark.waytrace.maxGroupRows": 25}):
        assert_rows_equal(
            rows(learning.detect_mode_changes(spark, sample, None, str(tmp_path))),
            expected,
        )


def test_change_points_match_held_out_diaries(spark, large_sample, tmp_path):
    learning.detect_mode_changes(spark, large_sample, str(tmp_path), diaries=True)
    scores = metrics(spark, tmp_path)
    assert (
        scores.accuracy > 0.8
        and scores.cut_precision > 0.65
        and scores.cut_recall > 0.75
    )


def test_most_vehicle_journeys_start_with_walking_leg(spark, sample):
    journeys = learning.journey_summary(spark, sample).toPandas()
    assert not journeys.duplicated(["user_id", "source_file"]).any()
    assert (
        journeys.n_transfers < journeys.n_legs
    ).all() and journeys.n_transfers.max() > 0
    assert (journeys.access_seconds.dropna() > 0).mean() > 0.5


def test_legs_match_held_out_labels(spark, large_sample, tmp_path):
    learning.detect_mode_changes(spark, large_sample, str(tmp_path), diaries=False)
    scores = metrics(spark, tmp_path)
    assert scores.accuracy > scores.baseline_accuracy + 0.3


def test_intersecting_roads_yield_four_streets_regardless_of_tile_size(spark, tmp_path):
    rng = random.Random(6)

    def make_trip(user, dy, dx, mode="car"):
        path = [
            (
                dy * step / 1000 + rng.gauss(0, 4e-5),
                dx * step / 1000 + rng.gauss(0, 4e-5),
            )
            for step in range(-10, 11)
        ]
        return str(user), mode, MORNING, 10, path

    trips = [make_trip(n, 1, 0) for n in range(12)] + [
        make_trip(n % 2, 0, 1) for n in range(8)
    ]
    trips += [make_trip(99, 1, 1)] + [make_trip(n, 1, -1, "Subway") for n in range(8)]
    store = write_trip_store(tmp_path, trips)
    edges = networks.infer_street_network(spark, store, store).collect()

    assert (
        sorted((row.n_trips, row.n_users) for row in edges)
        == [(8, 2)] * 2 + [(12, 12)] * 2
    )
    assert all(0.85 < row.length_km < 1.2 and 36 < row.mean_kmh < 45 for row in edges)
    node_degrees = Counter(
        node for row in edges for node in (row.from_junction, row.to_junction)
    )
    (intersection_id, n_streets), *_ = node_degrees.most_common()
    junctions = {
        row[0]: row[1:] for row in rows(spark.read.parquet(f"{store}/junctions"))
    }
    assert n_streets == 4 and km_between(junctions[intersection_id], (0, 0)) < 0.05

    tables = read_tables(spark, store, ACTIVITIES, TRACKPOINTS)
    tiled = streets.infer_network(*tables, tile_cells=17)
    assert rows(tiled.courses) == rows(spark.read.parquet(f"{store}/courses"))


def test_sparsely_sampled_trips_count_towards_street_traffic(spark, tmp_path):
    def make_trip(user, spacing_m):
        path = [
            (0.00015, offset_m / 1000 / KM_PER_DEGREE)
            for offset_m in range(0, 2401, spacing_m)
        ]
        return user, "car", MORNING, spacing_m // 10, path

    store = write_trip_store(
        tmp_path, [make_trip("dense", 100)] * 4 + [make_trip("sparse", 600)] * 3
    )
    (street,) = networks.infer_street_network(spark, store).collect()
    assert (street.n_trips, street.n_users, round(street.mean_kmh)) == (7, 2, 36)


@pytest.mark.parametrize(
    "job",
    [
        *PREDICTORS,
        learning.infer_track_owner,
        learning.recommend_places,
        learning.segment_users,
        learning.unusual_trips,
        partial(learning.detect_mode_changes, diaries=False),
        partial(networks.infer_street_network, min_trips=1),
    ],
)
def test_edge_case_and_empty_tables(spark, awkward, nothing, job):
    actual = rows(job(spark, awkward))
    assert actual and all(
        np.isfinite(v) for row in actual for v in row if isinstance(v, float)
    )
    assert job(spark, nothing).isEmpty()
