"""Apply NumPy kernels to batches of many small groups.

``applyInPandas`` makes one Python call per group, and that overhead far exceeds the work on a track
of fifty points. Here Spark shuffles and sorts the rows, and the kernel receives entire Arrow
batches, aligned to group boundaries so that no group is split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import waytrace
from waytrace.primitives.sizing import repartition_by_row_count, max_group_rows

# Pickle kernels by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(waytrace)

Arrays = dict[str, np.ndarray]
Kernel = Callable[[Arrays, np.ndarray], Arrays]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    schema: StructType | str,
    n_rows: int | None = None,
) -> DataFrame:
    """Call ``kernel(columns, starts)`` on batches of complete groups, each sorted by ``order``.

    ``starts`` is true on the first row of each group. The kernel returns the columns of ``schema``.
    Groups must be bounded in size, like the chunks of ``Sequences``, and contain no nulls.
    If ``n_rows`` is given, partitions are sized by ``repartition_by_row_count``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    keys, batch_rows = list(keys), max_group_rows(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, starts in _iter_complete_groups(
            _coalesce_batches(batches, batch_rows), keys
        ):
            yield pa.RecordBatch.from_pydict(
                kernel(columns, starts), schema=arrow_schema
            )

    df = (
        df.repartition(*keys)
        if n_rows is None
        else repartition_by_row_count(df, keys, n_rows)
    )
    return df.sortWithinPartitions(*keys, *order).mapInArrow(apply_kernel, schema)


def map_partial_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` like ``map_groups``, but without a shuffle, so groups may be incomplete.

    Use this for map-side partial aggregation, to reduce rows before a shuffle. The ``keys`` and
    ``order`` columns must be numeric.
    """
    arrow_schema = to_arrow_schema(schema)
    batch_rows = max_group_rows(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _coalesce_batches(batches, batch_rows):
            columns = take(
                columns, np.lexsort([columns[name] for name in [*keys, *order][::-1]])
            )
            starts = _mark_group_starts(columns, list(keys))
            yield pa.RecordBatch.from_pydict(
                kernel(columns, starts), schema=arrow_schema
            )

    return df.mapInArrow(apply_kernel, schema)


def take(columns: Arrays, indexer: np.ndarray | slice) -> Arrays:
    return {name: values[indexer] for name, values in columns.items()}


def mark_group_ends(starts: np.ndarray) -> np.ndarray:
    """Return a mask that is true on the last row of each group."""
    return np.append(starts[1:], True)


def get_group_slices(starts: np.ndarray) -> list[slice]:
    """Return the row slice of each group."""
    bounds = [*np.flatnonzero(starts).tolist(), len(starts)]
    return list(map(slice, bounds, bounds[1:]))


def get_group_start_indices(starts: np.ndarray) -> np.ndarray:
    """Return the start index of each row's group."""
    return np.maximum.accumulate(np.arange(len(starts)) * starts)


def build_output_schema(
    df: DataFrame, columns: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a schema from the given ``columns`` of ``df``, followed by the ``extra_ddl`` fields."""
    return StructType(
        [*[df.schema[name] for name in columns], *StructType.fromDDL(extra_ddl)]
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[Arrays]:
    """Combine Arrow batches into larger ones to amortise the kernel's per-call overhead."""
    while True:
        buffered, n_rows = [], 0
        while n_rows < min_rows and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_rows += batch.num_rows
        if not n_rows:
            return
        table = pa.Table.from_batches(buffered)
        yield {name: table[name].to_numpy() for name in table.schema.names}


def _iter_complete_groups(
    batches: Iterator[Arrays], keys: list[str]
) -> Iterator[tuple[Arrays, np.ndarray]]:
    """Yield complete groups, buffering each batch's last group as it may continue in the next."""
    pending = None
    for columns in batches:
        if pending:
            columns = {
                name: np.concatenate([pending[name], columns[name]]) for name in columns
            }
        starts = _mark_group_starts(columns, keys)
        last_start = np.flatnonzero(starts)[-1]
        pending = take(columns, slice(last_start, None))
        if last_start:
            yield take(columns, slice(last_start)), starts[:last_start]
    if pending:
        yield pending, _mark_group_starts(pending, keys)


def _mark_group_starts(columns: Arrays, keys: list[str]) -> np.ndarray:
    key_changed = np.any(
        [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
    )
    return np.insert(key_changed, 0, True)
