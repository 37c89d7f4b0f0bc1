"""Row count thresholds for splitting groups, sizing partitions and broadcasting tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.sources.scratch import checkpoint

MAX_GROUP_ROWS = "spark.waytrace.maxGroupRows"
MAX_TASK_ROWS = "spark.waytrace.maxTaskRows"
MAX_BROADCAST_ROWS = "spark.waytrace.maxBroadcastRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that a task processes without splitting it."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also limits how far salting can spread a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from ``n_rows`` to bound task size.

    Spark sizes tasks by compressed input bytes, a poor estimate of memory use when a task explodes
    its rows or sorts them several times. AQE does not coalesce an explicit partition count.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(
        n_rows / int(spark.conf.get(MAX_TASK_ROWS, "500000"))
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(max(required_partitions, min_partitions), *keys)


def fits_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is within the broadcast threshold.

    Otherwise, return it unchanged so that the join falls back to a shuffle.
    """
    return F.broadcast(df) if fits_broadcast(df.sparkSession, n_rows) else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint and count a lookup table before a join, and broadcast it if it is small."""
    df = checkpoint(df)
    return broadcast_if_small(df, df.count())
