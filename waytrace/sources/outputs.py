"""Save the results of individual jobs as plain Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from waytrace.sources import files, scratch


def save_result(
    df: DataFrame, target: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the new folder ``<target>/<name>`` and read it back.

    An existing result is never overwritten. Without a target, a scratch folder is used.
    """
    spark = df.sparkSession
    path = f"{target or scratch.new_scratch_path(spark, name)}/{name}"
    df.write.partitionBy(*partition_by).parquet(path, mode="errorifexists")
    saved_rows = spark.read.schema(df.schema).parquet(files.escape_glob(path))
    return saved_rows.select(df.columns) if partition_by else saved_rows
