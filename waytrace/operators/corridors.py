"""Mine travel corridors: cell sequences of any length that many users traverse in the same order.

Candidate routes start at every position of every path and are extended by a *stride* that triples
each iteration. Routes are keyed by a 128-bit fingerprint, and full cell sequences are built only
for the results. A route is no longer extended once it is infrequent, or once all its occurrences
have the same preceding cell, since the route starting at that cell subsumes it. A long corridor is
therefore extended only from its first cell, and no row holds more than two strides of a path.

Each candidate is shuffled once per iteration, with the cells of its stride, and partitioned by
*branch*: the candidates with a common prefix. Only then is it exploded into routes, which are
aggregated within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.geo import CELL_DEGREES, cell_key, unpack_cell_key, grid_cell
from waytrace.operators.tracks import ORDER_BY_TIME, build_usable_tracks, with_user_id
from waytrace.primitives.groups import join_lookup, union_all
from waytrace.primitives.sequences import before, overall, running_count
from waytrace.primitives.sizing import (
    repartition_by_row_count,
    prepare_lookup_table,
    max_group_rows,
)
from waytrace.sources.scratch import checkpoint

_POSITION_KEY = ["activity_id", "position"]
_START_KEY = ["activity_id", "start"]
_FINGERPRINT_COLUMNS = ["low_bits", "high_bits"]
_ROUTE_KEY = ["n_cells", *_FINGERPRINT_COLUMNS]
_SALTED_BRANCH_KEY = ["branch", "share", "n_shares"]
# Each route is counted three ways: alone, with its preceding cell and with its following cell.
_N_SIDES = 3


def find_frequent_routes(
    activities: DataFrame,
    points: DataFrame,
    min_users: int = 5,
    min_cells: int = 3,
    cell_degrees: float = CELL_DEGREES,
    stride: int = 6,
) -> DataFrame:
    """Return ``route, n_cells, n_activities, n_users`` for each closed frequent route.

    A route is closed if no longer route containing it has as many users. Routes are formatted as
    ``x:y`` cells joined by ``>``.
    """
    paths = checkpoint(
        with_user_id(_build_cell_paths(points, cell_degrees), activities)
    )
    candidates = paths.where(F.col("n_ahead") >= min_cells).selectExpr(
        *["activity_id", "position AS start", "user_id", "came_from", "n_ahead"],
        *[f"0L AS {hash_col}" for hash_col in _FINGERPRINT_COLUMNS],
    )
    route_counts, length = [], 0
    while True:
        strides = checkpoint(_with_next_cells(candidates, paths, length, stride))
        max_length = length + stride
        min_length = min(max(min_cells, length + 1), max_length)
        occurrences = _extend_routes(
            _partition_by_branch(strides, min_length - length), length
        )
        occurrences = occurrences.where(
            F.col("n_cells").between(min_length, max_length)
        )
        route_counts.append(checkpoint(_count_route_support(occurrences, min_users)))
        frontier = route_counts[-1].where(
            (F.col("n_cells") == max_length) & ~F.col("has_one_approach")
        )
        if frontier.isEmpty():
            routes = union_all(route_counts).where(
                F.col("is_closed") & (F.col("n_cells") >= min_cells)
            )
            return _format_routes(routes, paths)
        extended = _advance_fingerprints(
            strides.where(F.col("n_ahead") > max_length), length, stride
        )
        candidates = join_lookup(
            extended,
            frontier.select(_FINGERPRINT_COLUMNS),
            _FINGERPRINT_COLUMNS,
            _START_KEY,
        )
        length = max_length
        stride = min(3 * stride, max_group_rows(points.sparkSession))


def _build_cell_paths(points: DataFrame, cell_degrees: float) -> DataFrame:
    """Return each path's cells with the previous cell and ``n_ahead``, the cells left (inclusive)."""
    return (
        build_usable_tracks(points, ORDER_BY_TIME)
        .with_columns(cell=cell_key(*grid_cell(cell_degrees)))
        .scan(came_from=before("adjacent", "cell"))
        .where(~F.col("cell").eqNullSafe(F.col("came_from")))
        .scan(position=running_count(), n=overall("sum", F.lit(1)))
        .with_columns(n_ahead=F.col("n") - F.col("position") + 1)
        .rows()
        .select("activity_id", "position", "n_ahead", "cell", "came_from")
    )


def _with_next_cells(
    candidates: DataFrame, paths: DataFrame, length: int, stride: int
) -> DataFrame:
    """Add ``cells``: up to ``stride + 1`` cells following each candidate's first ``length``.

    Paths are split into overlapping sections of two strides, so a single section covers the range.
    """
    section_index = F.floor((F.col("position") - length - 1) / stride)
    sections = (
        paths.where(F.col("position") > length)
        .withColumn(
            "section",
            F.explode(
                F.sequence(F.greatest(section_index - 1, F.lit(0)), section_index)
            ),
        )
        .groupBy("activity_id", "section")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "cell")))["cell"].alias(
                "cells"
            )
        )
    )
    slice_start = ((F.col("start") - 1) % stride + 1).cast("int")
    return (
        candidates.withColumn("section", F.floor((F.col("start") - 1) / stride))
        .join(sections, ["activity_id", "section"])
        .select(
            *candidates.columns,
            F.slice("cells", slice_start, stride + 1).alias("cells"),
        )
    )


def _partition_by_branch(strides: DataFrame, n_prefix_cells: int) -> DataFrame:
    """Repartition candidates by their current fingerprint and next ``n_prefix_cells`` cells.

    A skewed branch is salted by user into ``n_shares`` buckets. A user whose rows alone exceed the
    group size limit is marked as ``regular`` and salted by activity as well.
    """
    branched = strides.withColumn(
        "branch", F.hash(*_FINGERPRINT_COLUMNS, F.slice("cells", 1, n_prefix_cells))
    )
    n_rows = F.sum(_N_SIDES * F.size("cells"))
    n_salts = F.ceil(n_rows / max_group_rows(strides.sparkSession)).alias("n_shares")
    skewed_branches = prepare_lookup_table(
        branched.groupBy("branch").agg(n_salts).where("n_shares > 1")
    )
    users = (
        branched.join(skewed_branches, "branch", "left_semi")
        .groupBy("branch", "user_id")
        .agg(n_salts)
    )
    skewed_users = users.where("n_shares > 1").selectExpr(
        "branch", "user_id", "user_id AS regular"
    )
    salt_hash = F.xxhash64(
        "user_id", F.when(F.isnotnull("regular"), F.col("activity_id"))
    )
    salted = (
        branched.join(skewed_branches, "branch", "left")
        .join(prepare_lookup_table(skewed_users), ["branch", "user_id"], "left")
        .fillna(1, "n_shares")
        .withColumn("share", F.pmod(salt_hash, "n_shares"))
    )
    return repartition_by_row_count(
        salted, _SALTED_BRANCH_KEY, strides.agg(n_rows).first()[0] or 0
    )


def _extend_routes(strides: DataFrame, length: int) -> DataFrame:
    """Explode each candidate's ``cells``, fingerprinting the route that ends at each cell."""
    route_window = Window.partitionBy(*_SALTED_BRANCH_KEY, *_START_KEY).orderBy(
        "n_cells"
    )
    terms = {
        hash_col: _fingerprint_term(hash_col, F.col("n_cells"), F.col("cell"))
        for hash_col in _FINGERPRINT_COLUMNS
    }
    fingerprint = {
        hash_col: F.col(hash_col).bitwiseXOR(F.bit_xor(term).over(route_window))
        for hash_col, term in terms.items()
    }
    return (
        strides.select("*", F.posexplode("cells").alias("index", "cell"))
        .withColumn("n_cells", F.col("index") + length + 1)
        .withColumns({**fingerprint, "goes_to": F.lead("cell").over(route_window)})
    )


def _advance_fingerprints(strides: DataFrame, length: int, stride: int) -> DataFrame:
    """Update each candidate's fingerprint to cover its route up to the end of the stride."""

    def update_fingerprint(hash_col: str) -> Column:
        cells = F.slice("cells", 1, stride)
        terms = F.transform(
            cells,
            lambda cell, index: _fingerprint_term(hash_col, index + length + 1, cell),
        )
        return F.aggregate(
            terms, F.col(hash_col), lambda acc, term: acc.bitwiseXOR(term)
        )

    return strides.withColumns(
        {hash_col: update_fingerprint(hash_col) for hash_col in _FINGERPRINT_COLUMNS}
    ).drop("cells")


def _fingerprint_term(hash_col: str, position: Column, cell: Column) -> Column:
    """Hash a cell and its position in the route for one 64-bit half of the fingerprint."""
    return F.xxhash64(F.lit(hash_col), position, cell)


def _count_route_support(occurrences: DataFrame, min_users: int) -> DataFrame:
    """Return each frequent route's support counts, an example occurrence and its pruning flags.

    Checking one-cell extensions is enough: if any longer route has as many users, so does one of
    them. An infrequent extension never does, so it is pruned as soon as its user count is complete.
    """
    side = F.col("side")
    extension_key = [*_ROUTE_KEY, "side", "neighbour"]
    unpivot_sql = f"stack({_N_SIDES}, 'own', 0L, 'before', came_from, 'after', goes_to)"
    example_aggs = [F.min_by(name, "activity_id").alias(name) for name in _START_KEY]
    is_frequent = F.col("n_users") >= min_users

    def max_over_sides(name: str, *sides: str) -> Column:
        return F.zeroifnull(F.max(F.when(side.isin(*sides), F.col(name))))

    return (
        occurrences.selectExpr("*", f"{unpivot_sql} AS (side, neighbour)")
        .where(F.isnotnull("neighbour"))
        .groupBy(
            *_SALTED_BRANCH_KEY, *extension_key, "regular", "user_id", "activity_id"
        )
        .agg(F.count("*").alias("n_passes"), F.min("start").alias("start"))
        .groupBy(*_SALTED_BRANCH_KEY, *extension_key, "regular")
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_activities"),
            F.sum("n_passes").alias("n_passes"),
            *example_aggs,
        )
        .where(is_frequent | (F.col("n_shares") > 1))
        .groupBy(extension_key)
        .agg(
            F.expr(
                "sum(if(regular IS NULL, n_users, 0)) + count(DISTINCT regular) AS n_users"
            ),
            *[F.sum(name).alias(name) for name in ("n_activities", "n_passes")],
            *example_aggs,
        )
        .where(is_frequent)
        .groupBy(_ROUTE_KEY)
        .agg(
            *[
                max_over_sides(name, "own").alias(name)
                for name in ("n_users", "n_activities", *_START_KEY)
            ],
            (
                max_over_sides("n_users", "before", "after")
                < max_over_sides("n_users", "own")
            ).alias("is_closed"),
            (
                max_over_sides("n_passes", "before")
                == max_over_sides("n_passes", "own")
            ).alias("has_one_approach"),
        )
    )


def _format_routes(routes: DataFrame, paths: DataFrame) -> DataFrame:
    positions = F.sequence("start", F.col("start") + F.col("n_cells") - 1)
    cell = F.struct(
        "position", F.concat_ws(":", *unpack_cell_key("cell")).alias("name")
    )
    return (
        routes.withColumn("position", F.explode(positions))
        .join(paths.select(*_POSITION_KEY, "cell"), _POSITION_KEY)
        .groupBy(*_ROUTE_KEY, "n_activities", "n_users")
        .agg(
            F.array_join(F.sort_array(F.collect_list(cell))["name"], ">").alias("route")
        )
        .select("route", "n_cells", "n_activities", "n_users")
    )
