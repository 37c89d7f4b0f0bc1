"""Shared DataFrame helpers for the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.primitives.groups import salt_skewed_join
from waytrace.primitives.sizing import get_shuffle_partitions
from waytrace.sources.outputs import save_result


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string as ``text``, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def text_key() -> Column:
    """Return a 64-bit content hash that distinguishes texts sharing an id, even millions."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element processed by a lambda in ``body``.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def salt_column(spark: SparkSession, column: str) -> Column:
    """Return a salt that splits a hot key into as many buckets as there are shuffle partitions."""
    return (
        F.pmod(F.xxhash64(column), F.lit(get_shuffle_partitions(spark)))
        .cast("int")
        .alias("salt")
    )


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Inner-join with salting to spread hot keys in ``rows`` across tasks. Reads ``rows`` twice."""
    key_counts = rows.groupBy(key).agg(F.count("*").alias("n_pairs"))
    rows, other, keys = salt_skewed_join(rows, other, key_counts, salt_columns)
    return rows.join(other, keys).drop(*keys[1:])


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise rows to shared storage. Unlike a checkpoint, this allows column pruning."""
    return save_result(rows, None, purpose)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    docs: DataFrame, lookup: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``lookup`` to ``docs`` as a struct column; return the result and the column name.

    ``keys`` maps columns of ``lookup`` to expressions over ``docs``. The join is null-safe and
    preserves all columns of ``docs``, regardless of their names.
    """
    key_name = unique_column_name(docs, "_keys")
    struct_name = unique_column_name(docs, "_found")
    keyed = docs.withColumn(
        key_name, F.struct(*[key.alias(name) for name, key in keys.items()])
    )
    conditions = [
        F.col(key_name)[name].eqNullSafe(F.col(struct_name)[name]) for name in keys
    ]
    return (
        keyed.join(
            lookup.select(F.struct("*").alias(struct_name)), conditions, "left"
        ).drop(key_name),
        struct_name,
    )
