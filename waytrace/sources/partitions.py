"""Key-based table partitioning, so that an update reads and rewrites only affected partitions.

A partition is a Parquet folder whose name encodes the partitioning rule and value, such as
``partition=activity_id.range250000.17``. Any other part, written while the table was small or under
different settings, may contain any key; the first update repartitions its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.functions.times import DAY, to_epoch
from waytrace.primitives.sizing import broadcast_if_small
from waytrace.schema import Table
from waytrace.sources import files
from waytrace.sources.store import PARTITION_COLUMN, TableStore

PARTITION_KEYS = "spark.waytrace.partitionKeys"
PARTITION_DAYS = "spark.waytrace.partitionDays"
PARTITION_BUCKETS = "spark.waytrace.partitionBuckets"
MIN_PARTITIONED_BYTES = "spark.waytrace.minPartitionedBytes"

_DEFAULTS = {
    PARTITION_KEYS: 250_000,
    PARTITION_DAYS: 7,
    PARTITION_BUCKETS: 64,
    MIN_PARTITIONED_BYTES: 128 << 20,
}


def get_partition_spec(spark: SparkSession, table: Table) -> tuple[str, Column]:
    """Return a table's partition rule name and value expression under the session's settings."""
    column, rule = table.partitioning
    n_keys, n_days, n_buckets = (
        _get_int_setting(spark, name)
        for name in (PARTITION_KEYS, PARTITION_DAYS, PARTITION_BUCKETS)
    )
    size, partition_expr = {
        "range": (n_keys, F.call_function("div", F.col(column), F.lit(n_keys))),
        "days": (n_days, F.floor(to_epoch(column) / (n_days * DAY))),
        "hash": (n_buckets, F.pmod(F.xxhash64(column), F.lit(n_buckets))),
        "value": ("", F.col(column)),
    }[rule]
    return f"{column}.{rule}{size}", partition_expr


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Add the partition column, then rebalance and sort so each partition gets few output files."""
    with_partition = df.withColumn(
        PARTITION_COLUMN, _build_partition_column(df.sparkSession, table)
    )
    sort_columns = dict.fromkeys(
        [PARTITION_COLUMN, table.partitioning[0], table.columns[0]]
    )
    return with_partition.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
        *sort_columns
    )


def partition_if_large(
    store: TableStore, table: Table, df: DataFrame, max_key: int = 0
) -> DataFrame:
    """Partition new rows for writing, unless the table is still too small to benefit."""
    needs_partitioning = table.partitioning and should_partition(store, table, max_key)
    return repartition_for_write(df, table) if needs_partitioning else df


def should_partition(store: TableStore, table: Table, max_key: int = 0) -> bool:
    """Return whether a table has partitions or reaches the size threshold or a second key range."""
    spark = store.spark
    paths = store.paths(table.name) if store.has(table) else []
    return (
        max_key >= _get_int_setting(spark, PARTITION_KEYS)
        or any(map(name_of, paths))
        or sum(files.size(spark, path) for path in paths)
        >= _get_int_setting(spark, MIN_PARTITIONED_BYTES)
    )


def move_rows(
    store: TableStore, df: DataFrame, source: Table, destination: Table
) -> None:
    """Move rows between tables in a single commit, rewriting only the affected partitions.

    ``df`` has the columns of ``destination``, a superset of those of ``source``. A row that only
    shares its ``id`` with a moved row is kept, so duplicate primary keys cause no data loss.
    """
    staged = store.stage(destination, repartition_for_write(df, destination))
    moved_rows = store.read_staged(destination, staged).select(source.columns)
    affected_parts = get_candidate_parts(store, source, moved_rows)
    existing_rows = store.read_parts(source, affected_parts)
    moved_ids = broadcast_if_small(moved_rows[["id"]], moved_rows.count())
    duplicate_id_rows = existing_rows.join(moved_ids, "id", "left_semi").exceptAll(
        moved_rows
    )
    remaining_rows = repartition_for_write(
        existing_rows.join(moved_ids, "id", "left_anti").union(duplicate_id_rows),
        source,
    )
    store.commit(
        append={source: remaining_rows, destination: staged},
        retire={source: affected_parts},
    )


def name_of(path: str) -> str:
    """Return the partition name in ``path``, or an empty string for an unpartitioned part."""
    folder = path.rpartition("/")[2]
    return (
        folder.removeprefix(f"{PARTITION_COLUMN}=")
        if folder.startswith(f"{PARTITION_COLUMN}=")
        else ""
    )


def get_candidate_parts(store: TableStore, table: Table, keys: DataFrame) -> list[str]:
    """Return the parts that may contain ``keys``. Pruned partitions are never opened or listed."""
    paths = store.paths(table.name)
    if not table.partitioning or table.partitioning[0] not in keys.columns:
        return paths
    rule_name, _ = get_partition_spec(store.spark, table)
    partition_names = sorted(
        {name for name in map(name_of, paths) if name.startswith(f"{rule_name}.")}
    )
    if not partition_names:
        return paths
    existing_partitions = F.broadcast(
        store.spark.createDataFrame(pa.table({PARTITION_COLUMN: partition_names}))
    )
    matching_partitions = (
        keys.select(_build_partition_column(store.spark, table))
        .join(existing_partitions, PARTITION_COLUMN, "left_semi")
        .distinct()
    )
    pruned_names = set(partition_names) - {
        row[PARTITION_COLUMN] for row in matching_partitions.collect()
    }
    return [path for path in paths if name_of(path) not in pruned_names]


def find_matching_parts(
    store: TableStore, table: Table, keys: DataFrame, join_columns: Sequence[str]
) -> list[str]:
    """Like ``get_candidate_parts``, but also prune partitions with no match on ``join_columns``.

    For a table without a partitioning rule, return all parts if any row matches, otherwise none.
    """
    candidate_rows = store.read_parts(table, get_candidate_parts(store, table, keys))
    matches = candidate_rows.join(keys, list(join_columns), "left_semi")
    return (
        []
        if not table.partitioning and matches.isEmpty()
        else get_candidate_parts(store, table, matches)
    )


def _build_partition_column(spark: SparkSession, table: Table) -> Column:
    rule_name, partition_expr = get_partition_spec(spark, table)
    value = F.coalesce(partition_expr.cast("string"), F.lit("none"))
    return F.concat(F.lit(f"{rule_name}."), value).alias(PARTITION_COLUMN)


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
