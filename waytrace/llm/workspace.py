"""Temporary storage for a long job's intermediate tables, released at the end of each phase."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waytrace.sources.files import temporary_folder
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import get_shared_folder

# Writes a DataFrame to shared storage under a descriptive name prefix and reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files as soon as their query finishes.

    Spark would otherwise retain them until the query plan is garbage-collected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Enable eager shuffle cleanup and yield a materializer whose tables are deleted on exit."""
    with brief_shuffles(spark), temporary_folder(
        spark, get_shared_folder(spark)
    ) as folder:
        yield lambda df, prefix: save_result(df, folder, f"{prefix}-{uuid.uuid4().hex}")
