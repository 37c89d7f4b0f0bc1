"""Bucketed copies of the tables in the session catalog, for repeated analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waytrace.schema import ACTIVITIES, TRACKPOINTS, Table
from waytrace.sources.store import TableStore


def save_bucketed(
    store: TableStore, target: str, prefix: str, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Save and return ``<prefix>_activities`` and ``<prefix>_trackpoints``, bucketed by activity.

    Windows over an activity's points and joins between the two tables then need no shuffle. Each
    activity maps to one bucket, so this suits stores whose tracks are within the load size limit.
    """

    def save_table(table: Table, bucket_key: str) -> DataFrame:
        name = f"{prefix}_{table.name}"
        writer = (
            store.read(table)
            .repartition(n_buckets, bucket_key)
            .write.bucketBy(n_buckets, bucket_key)
        )
        writer.sortBy(bucket_key).saveAsTable(
            name, format="parquet", path=f"{target}/{name}"
        )
        return store.spark.table(name)

    return save_table(ACTIVITIES, "id"), save_table(TRACKPOINTS, "activity_id")
