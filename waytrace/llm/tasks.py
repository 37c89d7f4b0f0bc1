"""Run NumPy kernels over texts in Spark tasks, using batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import waytrace
from waytrace.llm.arrays import lengths_to_offsets, run_starts

# Pickle kernels by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(waytrace)

MIB = 2**20

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each batch is held once in Python and twice in JVM off-heap buffers, which grow by doubling.
_DEFAULT_BATCH_BYTES = 7 * MIB

Columns = Mapping[str, Any]
T = TypeVar("T")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to text data, unless the session already has one configured.

    Called by jobs only; operators do not modify the session configuration.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, _DEFAULT_BATCH_BYTES)


def map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's batches. It must yield ``schema``'s columns by name."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
            # Workers are reused across tasks, and Arrow would otherwise keep its peak allocation.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run_kernel, schema)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    batch_bytes: int = MIB,
) -> DataFrame:
    """Apply ``kernel`` to batches containing about ``batch_bytes`` of ``text`` each."""
    return map_partitions(
        rows,
        lambda batches: map(kernel, rebatch_by_bytes(batches, batch_bytes)),
        schema,
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices that exceed ``batch_bytes`` by at most their last text."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        n_slices = -(-offsets[-1] // batch_bytes)
        yield from _split_batch(
            batch, run_starts(offsets[:-1] * n_slices // offsets[-1])
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one per key, splitting groups larger than ``max_rows``."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        is_start = run_starts(*[batch[key].to_numpy() for key in keys])
        if max_rows:
            rows = np.arange(len(is_start))
            is_start = (rows - np.maximum.accumulate(rows * is_start)) % max_rows == 0
        *complete, pending = _split_batch(batch, is_start)
        yield from complete
    if pending is not None:
        yield pending


def _split_batch(
    batch: pa.RecordBatch, is_start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*np.flatnonzero(is_start), batch.num_rows]):
        yield batch.slice(start, end - start)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that runs it once per worker and caches the result.

    Any data that ``factory`` captures is broadcast with it, so it must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create
