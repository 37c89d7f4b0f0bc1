"""Skew-resistant aggregations and joins that never need a whole group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.primitives.sequences import Sequences, overall, running_count
from waytrace.primitives.sizing import (
    repartition_by_row_count,
    broadcast_if_small,
    fits_broadcast,
    prepare_lookup_table,
    max_group_rows,
    get_shuffle_partitions,
)
from waytrace.sources.scratch import checkpoint

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

# Salts hash to arbitrary partitions, so balancing the load takes many salts per task.
_SALTS_PER_GROUP = 32

# Maximum number of 64-bit words in the filter built by `apply_bloom_filter`.
_BLOOM_FILTER_WORDS = 2**18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per group, breaking ties by the lowest value."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), value_col))
    return counts.groupBy(*keys).agg(most_frequent[value_col].alias(value_col))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``(F.sum | F.min | F.max, value)``.

    Rows are salted by ``spread_by``, which should have high cardinality within a group. Aggregates
    are replicated only to the salts present in their group, so a large group is joined across many
    tasks without inflating small ones. ``df`` is read twice, and its keys must not be null.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)))
    window = Window.partitionBy(*keys)
    aggregated_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(
            *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
        )
        .withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    return salted_df.join(aggregated_df, [*keys, "_salt"]).drop("_salt")


def salt_skewed_join(
    left_df: DataFrame,
    right_df: DataFrame,
    pair_counts: DataFrame,
    spread_by: Sequence[str],
    salts_per_group: int = _SALTS_PER_GROUP,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a many-to-many join, returning both sides and the join keys.

    Spark detects skew by input size, so it misses keys whose join output explodes. ``pair_counts``
    holds the keys and their output row count, ``n_pairs``. For keys above the limit, ``left_df``
    is salted by ``spread_by`` and ``right_df`` is replicated to every salt.
    """
    keys = pair_counts.drop("n_pairs").columns
    max_rows = max_group_rows(left_df.sparkSession)
    n_salts = F.ceil(F.col("n_pairs") * salts_per_group / max_rows)
    n_salts = F.least(
        n_salts, F.lit(_SALTS_PER_GROUP * get_shuffle_partitions(left_df.sparkSession))
    )
    hot_keys = pair_counts.where(F.col("n_pairs") > max_rows)
    hot_keys = checkpoint(hot_keys.select(*keys, n_salts.alias("_salt")))
    if not (n_hot_keys := hot_keys.count()):
        return left_df, right_df, keys

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        df = df.join(broadcast_if_small(hot_keys, n_hot_keys), keys, "left")
        return df.withColumn("_salt", salt_fn(F.coalesce("_salt", F.lit(1))))

    left_df = add_salt(left_df, lambda n: F.pmod(F.xxhash64(*spread_by), n))
    right_df = add_salt(right_df, lambda n: F.explode(F.sequence(F.lit(0), n - 1)))
    # An explicit partition count stops AQE from coalescing the small input partitions.
    left_df = left_df.repartition(
        get_shuffle_partitions(left_df.sparkSession), *keys, "_salt"
    )
    return left_df, right_df, [*keys, "_salt"]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table is counted and broadcast if it is small; a row that holds an array counts as
    ``weight`` rows. Otherwise, the hot keys of ``df`` are salted by ``spread_by``.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(df.sparkSession, _count_weighted_rows(lookup_df, weight)):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    df = checkpoint(df)
    pair_counts = df.groupBy(*keys).agg(F.count("*").alias("n_pairs"))
    df, lookup_df, join_keys = salt_skewed_join(df, lookup_df, pair_counts, spread_by)
    return df.join(lookup_df, join_keys, how).drop("_salt")


def join_lookup_uncached(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    weight: Column | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, for a very large ``df`` that is cheap to rescan.

    ``df`` is not checkpointed. If a shuffle is needed, the partition size is bounded.
    """
    lookup_df = checkpoint(lookup_df)
    n_rows = _count_weighted_rows(lookup_df, weight)
    if fits_broadcast(df.sparkSession, n_rows):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    n_rows += df.count()
    pair_counts = df.groupBy(*keys).agg(F.count("*").alias("n_pairs"))
    *sides, join_keys = salt_skewed_join(
        df, lookup_df, pair_counts, spread_by, salts_per_group=2
    )
    df, lookup_df = (
        repartition_by_row_count(side, join_keys, n_rows) for side in sides
    )
    return df.join(lookup_df.hint("merge"), join_keys, how).drop("_salt")


def _count_weighted_rows(df: DataFrame, weight: Column | None) -> int:
    return df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` to rows whose ``keys`` may occur in ``keys_df``, to reduce shuffle volume.

    Key types must match on both sides. There are no false negatives, but the Bloom filter's size
    is bounded, so its false positive rate rises as it saturates with millions of keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS)).alias(
        "_word"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = prepare_lookup_table(
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed_df = df.select("*", word_index).join(bloom_filter, "_word")
    return probed_df.where(F.col("_bits").bitwiseAND(bit_mask) != 0).select(df.columns)


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Return each group's count ``n`` and exact ``lower`` and ``upper`` median of a non-null column.

    Spark's built-in ``median`` buffers all of a group's values in one task; this ranks them with a
    distributed sort. The input is checkpointed unless ``sizes`` is given (see ``Sequences.of``).
    """
    values_df = df.select(*keys, value_col)
    ranked_df = (
        Sequences.of(
            checkpoint(values_df) if sizes is None else values_df,
            keys,
            [value_col],
            sizes,
        )
        .scan(rank=running_count(), n=overall("sum", F.lit(1)))
        .rows()
    )
    is_median_rank = F.abs(2 * F.col("rank") - F.col("n") - 1) <= 1
    return (
        ranked_df.where(is_median_rank)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            F.min(value_col).alias("lower"),
            F.max(value_col).alias("upper"),
        )
    )


def median() -> Column:
    """Return the median expression for the output of ``compute_median_bounds``."""
    return (F.col("lower") + F.col("upper")) / 2
