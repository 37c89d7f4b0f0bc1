"""Find trips by different users that follow nearly the same route.

A *route* is the set of grid cells an activity visits, and routes are compared by Jaccard
similarity. Identical routes are deduplicated first. The distinct routes are then sorted by their
MinHash values in many independent orders, as in an LSH forest: more similar routes share longer
prefixes, so adjacent routes are close matches in dense areas and weaker matches in sparse ones.
Exact similarity is computed only against each route's nearest neighbours from another user in
each sort order, which keeps the cost linear in the number of routes.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import is_valid_point
from waytrace.functions.geo import CELL, CELL_DEGREES, cell_key, grid_cell
from waytrace.operators.tracks import with_user_id
from waytrace.primitives.groups import union_all, with_group_aggregates
from waytrace.primitives.sequences import Sequences, after, before
from waytrace.sources.scratch import checkpoint

_N_HASHES = 64

# Hashes per sort order: some form the grouping key, the rest add one byte each to the sort key.
_GROUPING_HASHES = 2
_SORTING_HASHES = 8


def find_similar_routes(
    activities: DataFrame,
    points: DataFrame,
    min_similarity: float = 0.6,
    min_cells: int = 5,
    cell_degrees: float = CELL_DEGREES,
    n_orders: int = 32,
) -> DataFrame:
    """Return ``activity_id, match_id, similarity`` for the best match found per activity, if any.

    Similarities are exact, but a better match may be missed; raise ``n_orders`` to improve recall.
    """
    cells = checkpoint(
        points.where(is_valid_point())
        .select("activity_id", *grid_cell(cell_degrees))
        .distinct()
    )
    trips = checkpoint(_trips_by_route(activities, cells, min_cells))
    # Deduplicate routes by keeping the first trip. The owner is null if several users share one.
    first_user = F.col("first.user_id")
    last_user = F.col("last.user_id")
    routes = trips.where(F.col("activity_id") == F.col("first.activity_id")).select(
        "activity_id",
        "n_cells",
        F.when(first_user == last_user, first_user).alias("owner"),
    )
    route_cells = cells.join(routes, "activity_id").withColumnRenamed(
        "activity_id", "route"
    )
    pairs = _find_candidate_pairs(
        checkpoint(_minhash_signatures(route_cells)), n_orders, min_similarity
    )
    best_matches = _select_best_matches(pairs, route_cells, min_similarity)

    # Match each trip to another user's trip on the same route, or else on the most similar route.
    exact_matches = trips.where(first_user != last_user).withColumn(
        "similarity", F.lit(1.0)
    )
    other_trips = trips.selectExpr("activity_id AS other", "first", "last")
    similar_matches = (
        trips.selectExpr("activity_id", "user_id", "first.activity_id AS route")
        .join(best_matches.join(other_trips, "other"), "route")
        .drop("route")
    )
    match_id = F.expr(
        "if(first.user_id <> user_id, first, last).activity_id AS match_id"
    )
    return union_all([exact_matches, similar_matches]).select(
        "activity_id", match_id, "similarity"
    )


def _trips_by_route(
    activities: DataFrame, cells: DataFrame, min_cells: int
) -> DataFrame:
    """Return each trip with the ``first`` and ``last`` trip on its exact route, ordered by user."""
    fingerprints = cells.groupBy("activity_id").agg(
        F.count("*").alias("n_cells"),
        F.bit_xor(F.xxhash64(*CELL)).alias("low_bits"),
        F.bit_xor(F.xxhash64(F.lit(-1), *CELL)).alias("high_bits"),
    )
    trips = with_user_id(fingerprints.where(F.col("n_cells") >= min_cells), activities)
    trip = F.struct("user_id", "activity_id")
    return with_group_aggregates(
        trips,
        keys=["n_cells", "low_bits", "high_bits"],
        spread_by=["activity_id"],
        first=(F.min, trip),
        last=(F.max, trip),
    ).drop("low_bits", "high_bits")


def _minhash_signatures(route_cells: DataFrame) -> DataFrame:
    minhash_sql = ", ".join(f"min(hash({index}, cell))" for index in range(_N_HASHES))
    return (
        route_cells.withColumn("cell", F.xxhash64(*CELL))
        .groupBy("route", "owner", "n_cells")
        .agg(F.expr(f"array({minhash_sql}) AS hashes"))
    )


def _explode_sort_orders(signatures: DataFrame, n_orders: int) -> DataFrame:
    """Return one row per route and order, with grouping key ``prefix`` and sort key ``rest``."""
    sample_size = _GROUPING_HASHES + _SORTING_HASHES
    rng = random.Random(0)
    orders = [tuple(rng.sample(range(_N_HASHES), sample_size)) for _ in range(n_orders)]
    orders_sql = ", ".join(f"array{order}" for order in orders)
    sampled_hashes = [f"hashes[picks[{index}]]" for index in range(sample_size)]
    group_hashes = sampled_hashes[:_GROUPING_HASHES]
    sort_hashes = sampled_hashes[_GROUPING_HASHES:]
    sort_key = " | ".join(
        f"shiftleft({value} & 255L, {8 * n})" for n, value in enumerate(sort_hashes)
    )
    return signatures.selectExpr(
        "*", f"posexplode(array({orders_sql})) AS (n, picks)"
    ).selectExpr(
        "route",
        "owner",
        "n_cells",
        f"xxhash64(n, {', '.join(group_hashes)}) prefix",
        f"{sort_key} rest",
    )


def _find_candidate_pairs(
    signatures: DataFrame, n_orders: int, min_similarity: float
) -> DataFrame:
    """Pair each single-user ``route`` with candidates (``other``) taken by a different user."""

    def null_if_same_owner(neighbour: str) -> Column:
        return F.when(
            ~F.col("owner").eqNullSafe(F.col(f"{neighbour}.owner")), F.col(neighbour)
        )

    # Consecutive routes with the same owner all use the neighbours on either side of their run.
    neighbours = F.array(
        F.coalesce("previous", "run_previous"), F.coalesce("next", "run_next")
    )
    sizes = F.col("n_cells"), F.col("other.n_cells")
    return (
        Sequences.of(
            _explode_sort_orders(signatures, n_orders), ["prefix"], ["rest", "route"]
        )
        .with_neighbours("route", "owner", "n_cells")
        .with_columns(
            previous=null_if_same_owner("previous"), next=null_if_same_owner("next")
        )
        .scan(
            run_previous=before("nearest", "previous"),
            run_next=after("nearest", "next"),
        )
        .rows()
        .where(F.isnotnull("owner"))
        .select("route", "n_cells", F.explode(neighbours).alias("other"))
        .where(
            F.isnotnull("other")
            & (F.least(*sizes) / F.greatest(*sizes) >= min_similarity)
        )
        .select(
            "route",
            F.col("other.route").alias("other"),
            (sizes[0] + sizes[1]).alias("both"),
        )
        .distinct()
    )


def _select_best_matches(
    pairs: DataFrame, route_cells: DataFrame, min_similarity: float
) -> DataFrame:
    """Select each route's best candidate by exact Jaccard similarity.

    Routes are encoded as one 64-bit mask per 8x8 cell tile, so no value grows with route length.
    """
    x, y = (F.col(axis) for axis in CELL)
    tile = cell_key(F.shiftright(x, 3), F.shiftright(y, 3)).alias("tile")
    bit = (8 * x.bitwiseAND(7) + y.bitwiseAND(7)).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias(
        "mask"
    )
    masks = route_cells.groupBy("route", tile).agg(mask)
    intersection_size = F.sum(
        F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
    )
    return (
        pairs.join(masks, "route")
        .join(masks.toDF("other", "tile", "other_mask"), ["other", "tile"])
        .groupBy("route", "other", "both")
        .agg(
            (intersection_size / (F.col("both") - intersection_size)).alias(
                "similarity"
            )
        )
        .where(F.col("similarity") >= min_similarity)
        .groupBy("route")
        .agg(F.max(F.struct("similarity", "other")).alias("best"))
        .select("route", "best.*")
    )
