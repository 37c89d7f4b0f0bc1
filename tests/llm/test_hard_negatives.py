"""Test hard negative mining and the cover tree against brute-force search on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, table
from tests.support import sort_rows, rows, settings
from waytrace.llm import hard_negatives
from waytrace.llm.cover_tree import MAX_SCORE, build_tree, search_tree
from waytrace.llm.hard_negatives import TilingConfig, _build_tiles, mine_hard_negatives


def embeddings(spark, input_rows):
    extra_cols = [
        F.lit("extra").alias(name)
        for name in [*CONFLICTING_COLUMNS, "query", "score", "rank", "low"]
    ]
    return table(
        spark, input_rows, "vec_id bigint, embedding array<double>, label int"
    ).select("*", *extra_cols)


def clustered(rng, n, dim):
    centroids = rng.normal(size=(30, dim)) * rng.uniform(0.5, 1, size=(30, 1))
    return centroids[rng.integers(30, size=n)] + 0.03 * rng.normal(size=(n, dim))


@pytest.mark.parametrize("scale", [4, 1000, 2**27])
def test_tree_search_matches_full_scan_with_fewer_comparisons(scale):
    rng = np.random.default_rng(5)
    vectors = (clustered(rng, 4000, 12) * scale).astype(np.int64)
    ids = rng.permutation(4000)
    queries = vectors[:60]
    dot_products = queries @ vectors.T
    high = np.sort(dot_products)[np.arange(60), rng.integers(3000, 4000, 60)]
    low = high - abs(high) // 5
    tree, order = build_tree(vectors, ids)
    assert sorted(order) == list(range(4000))
    n_scored = []

    def is_eligible(query_indices, leaves):
        n_scored.append(len(query_indices) * len(tree.ids[leaves]))
        return (query_indices[:, None] + tree.ids[leaves]) % 3 > 0

    actual = search_tree(tree, queries, low, high, 4, is_eligible)
    for n, scores in enumerate(dot_products):
        eligible_mask = (low[n] <= scores) & (scores <= high[n]) & ((n + ids) % 3 > 0)
        valid_mask = actual.scores[n] > -MAX_SCORE
        expected = sorted(zip(-scores[eligible_mask], ids[eligible_mask]))[:4]
        assert (
            list(zip(-actual.scores[n, valid_mask], actual.ids[n, valid_mask]))
            == expected
        )
    assert sum(n_scored) < dot_products.size / 2


def brute_force(input_rows):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in input_rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e20 for x in vector)
    ]
    for anchor_id, anchor, anchor_label in valid_rows:
        if anchor_id % 10:
            continue
        ranked = sorted(
            (-sum(map(int.__mul__, anchor, v)), n, label) for n, v, label in valid_rows
        )
        positives = [
            (n, -score)
            for score, n, label in ranked
            if label == anchor_label and n != anchor_id
        ]
        negatives = [(n, -score) for score, n, label in ranked if label != anchor_label]
        for positive_id, pos_score in positives[:5]:
            hard = [
                (n, score)
                for n, score in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ]
            for rank, (negative_id, score) in enumerate(hard[:5], 1):
                yield anchor_id, positive_id, rank, negative_id, pos_score, score


@pytest.mark.parametrize("n_lanes", [1, 3])
def test_tiles_cover_each_tree_query_pair_once_and_replicate_trees_per_lane(
    spark, n_lanes
):
    trees = spark.range(40).selectExpr("id AS tree", "id AS shard")
    dummy_cols = [f"0 AS {name}" for name in ("anchor_id", "label", "low", "high")]
    queries = spark.range(600).selectExpr(
        "id AS query", "array(1) AS vector", *dummy_cols
    )
    tiling = TilingConfig(
        block_rows=10, broadcast_bytes=0, lane_bytes=60_000 // n_lanes
    )
    tiles = _build_tiles(trees, queries, tiling).withColumn(
        "task", F.spark_partition_id()
    )
    pairs = tiles.select(
        "tree", "task", F.explode("queries.query").alias("asked")
    ).toPandas()
    assert len(pairs) == len(pairs.drop_duplicates(["tree", "asked"])) == 40 * 600
    assert (
        pairs.groupby("tree").task.nunique().max() == n_lanes
        and pairs.task.nunique() > 5
    )


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(70, 20, broadcast_bytes=0, lane_bytes=9000)]
)
def test_matches_brute_force_on_edge_cases(spark, tiling):
    rng = np.random.default_rng(6)
    vectors = clustered(rng, 400, 5).tolist()
    vectors += [vectors[0]] * 200
    input_rows = [
        (n - 50, vector, int(rng.integers(4))) for n, vector in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [1.0],
        [1.0] * 9,
        [math.nan],
        [-math.inf],
        [1.0, None],
        [1e300],
    ]
    input_rows += [(1000 + 10 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    input_rows += [
        input_rows[0],
        input_rows[1],
        (None, vectors[1], 1),
        (2000, vectors[2], None),
    ]
    input_rows += [
        (2010, [1.0, 1.0], 7),
        (2020, [-1.0, -1.0], 7),
        (2030, [1.0], 8),
        (2040, [3e6] * 5, 2),
    ]
    actual = mine_hard_negatives(
        embeddings(spark, input_rows), F.col("vec_id") % 10 == 0, tiling=tiling
    )
    assert rows(actual) == sort_rows(brute_force(input_rows))


def test_pruning_across_trees_reduces_candidates_and_preserves_ties(spark, monkeypatch):
    rng = np.random.default_rng(7)
    search_results = []
    map_partitions = hard_negatives.map_partitions

    def record_search(df, kernel, schema):
        search_results.append(map_partitions(df, kernel, schema))
        return search_results[-1]

    monkeypatch.setattr(hard_negatives, "map_partitions", record_search)
    vectors = (rng.integers(-9, 10, size=(1500, 6)) / 256).tolist()
    input_rows = [(n, vector, int(rng.integers(3))) for n, vector in enumerate(vectors)]
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        is_anchor = F.col("vec_id") % 10 == 0
        tiling = TilingConfig(tree_rows=50, block_rows=300)
        actual = rows(
            mine_hard_negatives(embeddings(spark, input_rows), is_anchor, tiling=tiling)
        )
    assert actual == sort_rows(brute_force(input_rows))
    # Searched independently, each of the ten trees for an anchor's label would return five positives.
    assert search_results[-2].count() < 150 * 10 * 5 / 2


@pytest.mark.parametrize(
    "given", [[], [(1, [1.0], 1), (2, [1.0], 2)], [(0, [], 1), (3, None, 1)]]
)
def test_returns_empty_without_rows_anchors_or_positives(spark, given):
    assert mine_hard_negatives(embeddings(spark, given), F.col("vec_id") == 0).isEmpty()
