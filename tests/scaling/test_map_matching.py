"""Test checkpoint sizes in map matching, using synthetic streets and tracks."""

from datetime import timedelta

from tests.brute_force import StreetNetwork, assert_min_cost_matches
from tests.datasets import write_tables
from tests.support import at
from waytrace.operators.map_matching import match_to_streets
from waytrace.schema import STREET_SEGMENTS, TRACKPOINTS
from waytrace.sources.store import read_tables

NOON = at("2008-05-01 12:00:00")


def test_candidate_pairs_and_distant_streets_are_not_checkpointed(
    spark, tmp_path, no_broadcasts, checkpoints
):
    endpoints = [(40.001, 116.0), (39.999, 116.0), (40.0, 116.001), (40.0, 115.999)]
    junction_edges = [((40.0, 116.0), endpoint) for endpoint in endpoints]
    ids = [2**60 + 1, 2**60 + 3, 2**60 + 5, None]
    segments = [(segment_id, *a, *b) for segment_id, (a, b) in zip(ids, junction_edges)]
    segments += [(n, 10.0, n / 1000, 10.0, (n + 1) / 1000) for n in range(2000)]
    track = [
        (40 + (n % 7 - 3) / 20_000, 116 + (n % 5 - 2) / 15_000) for n in range(200)
    ]
    points = [
        (n, 1, *coords, 0, NOON + timedelta(seconds=n))
        for n, coords in enumerate(track)
    ]
    store = write_tables(tmp_path, trackpoints=points, street_segments=segments)

    tables = read_tables(spark, store, TRACKPOINTS, STREET_SEGMENTS)
    actual = match_to_streets(*tables).orderBy("point_id").collect()
    assert_min_cost_matches(
        StreetNetwork(junction_edges), track, [row[2:5] for row in actual]
    )
    assert {row.segment_id for row in actual} <= set(ids)
    assert max(sum(ckpt.rows_by_task) for ckpt in checkpoints) <= len(points)
