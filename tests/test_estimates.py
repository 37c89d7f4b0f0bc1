"""Compare approximate aggregations and samples with exact results."""

import math
import statistics
from collections import defaultdict

import pytest

from tests.support import get_executed_plan, query, rows
from waytrace.operators import grids
from waytrace.plans import maps, maps_sql, networks, networks_sql


@pytest.fixture(params=["large_sample", "awkward", "nothing"])
def source(request):
    return request.getfixturevalue(request.param)


def test_cell_visitors(spark, source):
    exact = {row[:3]: row[3:] for row in query(source, maps_sql.EXACT_CELL_VISITORS)[1]}
    actual = {
        row[:3]: row[3:] for row in rows(maps.approx_cell_visitors(spark, source))
    }
    assert {key: row[0] for key, row in actual.items()} == {
        k: row[0] for k, row in exact.items()
    }
    for key, (_, n_users) in exact.items():
        assert actual[key][1] >= 1 and abs(actual[key][1] - n_users) <= max(
            0.05 * n_users, 1
        )


def test_speed_quantiles(spark, source):
    exact = dict(query(source, maps_sql.SORTED_MODE_SPEEDS)[1])
    actual = rows(maps.approx_speed_quantiles(spark, source))
    assert {row[0]: row[1] for row in actual} == {
        mode: len(kmh) for mode, kmh in exact.items()
    }
    for mode, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                exact[mode][low - 1] - 1e-6 <= estimate <= exact[mode][high - 1] + 1e-6
            )


def test_busiest_cells(spark, source):
    exact = {row[:2]: row[2] for row in query(source, maps_sql.FINE_CELL_COUNTS)[1]}
    total = sum(exact.values())
    actual = {
        row[:2]: row[2:] for row in rows(maps.approx_busiest_cells(spark, source))
    }
    assert {cell for cell, count in exact.items() if count >= 0.001 * total} <= set(
        actual
    )
    for cell, (estimate, reported_total) in actual.items():
        assert exact[cell] >= 0.0005 * total and reported_total == total
        assert abs(estimate - exact[cell]) <= 0.00025 * total


def test_sample_has_expected_size_per_cell_and_is_uniform(spark, source):
    points_by_id = {
        row[0]: row[1:] for row in query(source, maps_sql.RANKED_CELL_POINTS)[1]
    }
    samples, relative_ranks = defaultdict(list), []
    for x, y, row_number, count, point_id, *values in rows(
        maps.sample_points_for_plot(spark, source)
    ):
        rank = points_by_id[point_id][3]
        assert points_by_id[point_id] == (x, y, count, rank, *values)
        samples[x, y].append((point_id, row_number))
        relative_ranks.append((rank - 0.5) / count)
    for cell, count in {row[:2]: row[2] for row in points_by_id.values()}.items():
        assert [row_number for _, row_number in sorted(samples[cell])] == list(
            range(1, min(count, 50) + 1)
        )
    assert not relative_ranks or abs(
        statistics.mean(relative_ranks) - 0.5
    ) <= 2 / math.sqrt(len(relative_ranks))


def test_sample_is_independent_of_row_order(spark, sample):
    points = spark.read.parquet(f"{sample}/trackpoints.parquet")
    shuffled = points.repartition(5, "latitude")
    assert rows(grids.sample_per_cell(points, 3)) == rows(
        grids.sample_per_cell(shuffled, 3)
    )


def test_sample_applies_per_cell_limit_before_shuffle(spark, sample):
    assert "50, Partial" in get_executed_plan(
        maps.sample_points_for_plot(spark, sample)
    )


def test_similar_routes(spark, source):
    matches = defaultdict(dict)
    for activity_id, match_id, similarity in query(source, networks_sql.ROUTE_MATCHES)[
        1
    ]:
        matches[activity_id][match_id] = similarity
    actual = rows(networks.approx_similar_routes(spark, source))
    assert len({row[0] for row in actual}) == len(actual)
    assert all(
        similarity == matches[query_id][candidate_id]
        for query_id, candidate_id, similarity in actual
    )
    best = {
        query_id: max(similarities.values())
        for query_id, similarities in matches.items()
    }
    near_best = [
        query_id
        for query_id, _, similarity in actual
        if similarity >= best[query_id] - 0.1
    ]
    assert len(near_best) >= math.floor(0.97 * len(matches))
