"""Test the standard analytical queries on tables small enough to verify by hand."""

import pytest

from tests.datasets import write_tables
from tests.support import at, get_executed_plan, rows, settings
from waytrace.plans import questions

USERS = [("000", False), ("010", True), ("020", True), ("112", True)]
ACTIVITIES = [
    (1, "010", "taxi", "2007-12-31 23:30:00", "2008-01-01 02:29:59"),
    (2, "010", "bus", "2008-03-01 08:00:00", "2008-03-01 08:10:59"),
    (3, "112", "walk", "2008-05-01 10:00:00", "2008-05-01 10:03:00"),
    (4, "112", "Walk", "2008-05-02 10:00:00", "2008-05-02 10:59:59"),
    (5, "020", "bike", "2008-01-01 00:00:00", "2008-01-01 00:00:00"),
    (6, "020", None, "2009-01-01 00:00:00", "2009-01-01 00:01:00"),
]
POINTS = [
    (1, 1, 39.916, 116.397, 100, "2007-12-31 23:30:00"),
    (2, 1, 39.950, 116.400, 150, "2008-01-01 02:29:59"),
    (3, 2, 40.000, 116.300, 50, "2008-03-01 08:00:00"),
    (4, 2, 40.001, 116.300, 40, "2008-03-01 08:05:00"),
    (5, 2, 40.002, 116.300, 45, "2008-03-01 08:10:59"),
    (6, 3, 39.000, 116.000, 10, "2008-05-01 10:00:00"),
    (7, 3, 39.001, 116.000, -777, "2008-05-01 10:01:00"),
    (8, 3, 39.002, 116.000, 30, "2008-05-01 10:02:00"),
    (9, 3, 39.003, 116.000, -800, "2008-05-01 10:03:00"),
    (10, 4, 40.000, 116.000, 500, "2008-05-02 10:00:00"),
    (11, 4, 40.001, 116.000, 490, "2008-05-02 10:06:00"),
    (12, 4, 40.002, 116.000, 495, "2008-05-02 10:59:59"),
    (13, 5, 39.921, 116.397, 20, "2008-01-01 00:00:00"),
]


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("store"),
        users=USERS,
        activities=[(*row[:3], at(row[3]), at(row[4]), None) for row in ACTIVITIES],
        trackpoints=[(*row[:5], at(row[5])) for row in POINTS],
    )


@pytest.mark.parametrize(
    "job, options, expected",
    [
        (questions.table_counts, {}, [(4, 6, 13)]),
        (questions.mean_activities_per_user, {}, [(1.5,)]),
        (questions.most_active_users, {"k": 2}, [("010", 2), ("020", 2)]),
        (questions.users_by_mode, {}, [("010",)]),
        (questions.users_by_mode, {"mode": "WALK"}, [("112",)]),
        (
            questions.mode_counts,
            {},
            [("walk", 2), ("bike", 1), ("bus", 1), ("taxi", 1)],
        ),
        (questions.top_years_by_count, {"k": 2}, [(2008, 4), (2007, 1)]),
        (questions.top_years_by_hours, {"k": 2}, [(2007, 2), (2008, 0)]),
        (questions.top_years_by_exact_hours, {}, [(2007, pytest.approx(10799 / 3600))]),
        (questions.path_distance, {}, [(pytest.approx(111.417316),)]),
        (questions.path_distance, {"year": 2009}, [(0.0,)]),
        (questions.path_distance_within_activities, {}, [(pytest.approx(0.555975),)]),
        (questions.altitude_gain, {}, [("010", 55), ("112", 25), ("020", None)]),
        (questions.altitude_gain_in_metres, {"k": 1}, [("010", pytest.approx(16.764))]),
        (questions.time_reversals, {}, [("020", 1)]),
        (questions.users_in_box, {}, [("010",)]),
        (
            questions.dominant_mode,
            {},
            [("010", "bus"), ("020", "bike"), ("112", "walk")],
        ),
    ],
)
def test_query_returns_expected_rows_in_order(spark, store, job, options, expected):
    assert [tuple(row) for row in job(spark, store, **options).collect()] == expected


def test_default_gap_threshold_is_six_minutes(spark, store):
    assert rows(questions.activities_with_gaps(spark, store)) == [
        ("010", 1),
        ("112", 1),
    ]
    assert rows(questions.activities_with_gaps(spark, store, 359)) == [
        ("010", 2),
        ("112", 1),
    ]


def test_mean_rounds_half_up(spark, tmp_path):
    users = [(str(n), False) for n in range(32)]
    store = write_tables(tmp_path, users=users, activities=[(1, *[None] * 5)])
    assert rows(questions.mean_activities_per_user(spark, store)) == [(0.0313,)]


def test_time_reversals_are_detected_across_bigint_id_range(spark, tmp_path):
    late = at("2008-01-02 00:00:00")
    early = at("2008-01-01 00:00:00")
    ids = [-(2**63) + 1, 0, 2048, 2**40, 2**63 - 1]
    points = [
        (n + d, 1, 0.0, 0.0, 0, time)
        for n in ids
        for d, time in ((-1, late), (0, early))
    ]
    store = write_tables(
        tmp_path, activities=[(1, "001", *[None] * 4)], trackpoints=points
    )
    assert rows(questions.time_reversals(spark, store)) == [("001", len(ids))]


def test_report_is_saved_and_never_overwritten(spark, store, tmp_path):
    report_df = questions.analysis_report(spark, store, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == rows(report_df)
    assert report_df.select("analysis").distinct().count() == 12
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        questions.analysis_report(spark, store, str(tmp_path))


def test_predicate_pushdown_and_column_pruning(spark, store, intermediate_plans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        box_plan, path_plan, gain_plan = (
            get_executed_plan(job(spark, store))
            for job in (
                questions.users_in_box,
                questions.path_distance,
                questions.altitude_gain,
            )
        )
    path_plan += "".join(intermediate_plans)
    assert (
        "GreaterThanOrEqual(latitude" in box_plan
        and "LessThanOrEqual(longitude" in box_plan
    )
    assert (
        "EqualTo(user_id,112)" in path_plan and "LessThan(start_date_time" in path_plan
    )
    assert "GreaterThan(altitude,-777)" in gain_plan and "latitude" not in gain_plan
    assert gain_plan.count("Exchange hashpartitioning(activity_id") == 1
