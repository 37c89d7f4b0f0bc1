"""The building blocks against direct computations in Python."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows
from waytrace.primitives import graphs, groups, intervals, rasters
from waytrace.primitives.batches import mark_group_ends, map_groups
from waytrace.primitives.sequences import Sequences, after, before, overall, up_to

WINDOW_SLICES = {
    before: lambda values, i: values[:i],
    up_to: lambda values, i: values[: i + 1],
    after: lambda values, i: values[:i:-1],
    overall: lambda values, i: values,
}
AGGREGATES = {"sum": sum, "min": min, "max": max, "nearest": lambda values: values[-1]}


@pytest.fixture(scope="module")
def values_by_key():
    """A long group with a run of nulls longer than a block, a group of nulls, and short groups."""
    rng = random.Random(3)
    noisy = [rng.choice([None, rng.randint(-50, 50)]) for _ in range(120)]
    return {
        1: noisy[:50] + [None] * 60 + noisy[50:],
        2: [None] * 30,
        3: [7],
        4: noisy[:9],
    }


@pytest.fixture(scope="module")
def keyed(spark, values_by_key):
    data = [
        (key, *item)
        for key, values in values_by_key.items()
        for item in enumerate(values)
    ]
    return spark.createDataFrame(data, "key int, position int, value int").cache()


@pytest.mark.parametrize("split", [False, True])
def test_folds(request, keyed, values_by_key, split):
    if split:
        request.getfixturevalue("tiny_groups")
    folds = [
        pair
        for pair in itertools.product(WINDOW_SLICES, AGGREGATES)
        if pair != (overall, "nearest")
    ]

    def direct(values, i, reach, kind):
        present = [
            value for value in WINDOW_SLICES[reach](values, i) if value is not None
        ]
        return AGGREGATES[kind](present) if present else None

    sequences = Sequences.of(keyed, ["key"], ["position"])
    named = {f"{kind}_{reach.__name__}": reach(kind, "value") for reach, kind in folds}
    found = sequences.scan(**named)
    assert sequences.is_cut == split
    assert_rows_equal(
        rows(found.rows()),
        [
            (key, i, value, *[direct(values, i, *fold) for fold in folds])
            for key, values in values_by_key.items()
            for i, value in enumerate(values)
        ],
    )


def test_neighbours_skip_blocks_that_a_filter_emptied(
    keyed, values_by_key, tiny_groups
):
    sequences = Sequences.of(keyed, ["key"], ["position"]).where(F.isnotnull("value"))
    found = sequences.with_neighbours("position").rows().where("key = 1")
    kept = [i for i, value in enumerate(values_by_key[1]) if value is not None]
    expected = zip([None, *kept], kept, [*kept[1:], None])
    assert_rows_equal(
        rows(found, "previous.position", "position", "next.position"), expected
    )


def test_no_piece_exceeds_the_limit_even_if_all_rows_tie(spark, tiny_groups):
    copies = spark.range(1000).selectExpr("id % 2 AS key", "0 AS time", "id")
    sequences = Sequences.of(copies, ["key"], ["time", "id"])
    assert max(rows(sequences.frame.groupBy(sequences.piece).count(), "count")) == (25,)


def test_middle_values(keyed, values_by_key, tiny_groups):
    present = {
        key: [v for v in values if v is not None]
        for key, values in values_by_key.items()
    }
    assert rows(groups.compute_median_bounds(keyed.dropna(), ["key"], "value")) == [
        (
            key,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in present.items()
        if values
    ]


def test_group_totals(keyed, values_by_key):
    found = groups.with_group_aggregates(
        keyed, ["key"], ["position"], last=(F.max, "position")
    )
    expected = [
        (key, len(values) - 1) for key, values in values_by_key.items() for _ in values
    ]
    assert rows(found, "key", "last") == expected


def test_kernels_get_whole_sorted_groups(keyed, values_by_key, tiny_groups):
    def bounds(columns, starts):
        first = columns["position"][starts]
        last = columns["position"][mark_group_ends(starts)]
        return {"key": columns["key"][starts], "first": first, "last": last}

    schema = "key int, first int, last int"
    found = map_groups(keyed.drop("value"), ["key"], ["position"], bounds, schema)
    assert rows(found) == [
        (key, 0, len(values) - 1) for key, values in values_by_key.items()
    ]


def test_overlapping_intervals_share_exactly_one_slot(spark):
    rng = random.Random(5)
    starts = [rng.randint(-100, 100) for _ in range(120)]
    spans = [
        (n % 2, n, t, t + rng.choice([1, 2, 9, 10**9])) for n, t in enumerate(starts)
    ]
    frame = spark.createDataFrame(spans, "key int, n int, start bigint, end bigint")
    ticked = intervals.with_ticks(frame, ["key"])
    asks, offers, group = intervals.prepare_overlap_join(ticked, ticked, ["key"])
    met = asks.join(offers.select(*group, F.col("n").alias("other")), group)
    assert_rows_equal(
        rows(met, "n", "other"),
        [
            (n, other)
            for key, n, start, end in spans
            for other_key, other, other_start, other_end in spans
            if key == other_key and start < other_end and other_start < end
        ],
    )


def test_nested_intervals_take_few_slots(spark):
    nested = spark.range(1, 2001).selectExpr("0 AS key", "-id AS start", "id AS end")
    ticked = intervals.with_ticks(nested, ["key"])
    asks, _, _ = intervals.prepare_overlap_join(ticked, ticked, ["key"])
    assert asks.count() < 30 * 2000


def test_components_of_a_long_chain_a_hub_and_a_lone_node(spark, tiny_groups):
    links = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -1)]
    )
    found = graphs.connected_components(
        spark.createDataFrame(links, "source long, target long")
    )
    members = found.groupBy("component").agg(F.min("node"), F.max("node"), F.count("*"))
    assert rows(members.drop("component")) == [
        (-1, -1, 1),
        (0, 300, 301),
        (1000, 1099, 100),
    ]


def test_shortest_path_may_leave_a_district_and_come_back(spark):
    links = [
        (0, 1, 100),
        (0, 10, 1),
        (10, 20, 0),
        (20, 1, 2),
        (1, 2, 5),
        (2, 0, 0),
        (3, 0, 1),
    ]
    frame = spark.createDataFrame(links, "source long, target long, cost long")
    found = graphs.shortest_paths(frame, 0, lambda node: F.floor(F.col(node) / 10))
    assert dict(rows(found)) == {0: 0, 10: 1, 20: 1, 1: 3, 2: 8}


def test_thinning_leaves_a_cross_of_single_lines():
    image = np.zeros((41, 41), dtype=bool)
    image[18:23, 2:39] = image[2:39, 18:23] = True
    lines = rasters.skeletonize(image, passes=3)
    degrees = rasters.neighbours(lines, *np.nonzero(lines)).sum(axis=0)
    assert (degrees == 1).sum() == 4 and lines[20, 6:35].all() and lines[6:35, 20].all()
    assert lines[10].sum() == lines[:, 10].sum() == 1
