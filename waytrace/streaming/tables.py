"""Micro-batch writes to a store: appends, and upserts that rewrite only affected partitions."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from waytrace.primitives.sizing import broadcast_if_small
from waytrace.schema import Table
from waytrace.session import run_concurrently
from waytrace.sources import partitions
from waytrace.sources.scratch import checkpoint
from waytrace.sources.store import StagedWrite, TableStore


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by one of the key columns."""

    table: Table
    key: tuple[str, ...]

    def read(self, store: TableStore, among: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined to ``among`` on the key columns it contains."""
        if among is None or not store.has(self.table):
            return store.read_or_empty(self.table)
        among = checkpoint(among)
        parts = partitions.get_candidate_parts(store, self.table, among)
        return _filter_by_keys(store.read_parts(self.table, parts), among)


@dataclass
class BatchChanges:
    """The pending writes of one micro-batch, committed atomically with the batch ID."""

    store: TableStore
    batch_id: int | None = None
    notes: dict = field(default_factory=dict)
    _replace: dict[Table, DataFrame | StagedWrite] = field(default_factory=dict)
    _append: dict[Table, DataFrame | StagedWrite] = field(default_factory=dict)
    _retire: dict[Table, list[str]] = field(default_factory=dict)
    _upserts: list[partial] = field(default_factory=list)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._replace[table] = df

    def append(self, table: Table, data: DataFrame | StagedWrite) -> None:
        is_staged = isinstance(data, StagedWrite)
        self._append[table] = (
            data
            if is_staged
            else partitions.partition_if_large(self.store, table, data)
        )

    def upsert(
        self, table: KeyedTable, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Queue an upsert of ``df`` by key that first deletes the keys in ``replacing``."""
        self._upserts.append(partial(self._merge, table, df, replacing))

    def commit(self) -> None:
        """Commit any pending changes as a single new version of the store."""
        run_concurrently(self.store.spark, self._upserts)
        if self._replace or self._append:
            self.store.commit(
                self._replace, self._append, self.batch_id, self.notes, self._retire
            )

    def _merge(
        self, keyed_table: KeyedTable, df: DataFrame, replacing: DataFrame | None
    ) -> None:
        table = keyed_table.table
        key = F.struct(*keyed_table.key)
        df = table.conform(df.select(table.columns))
        if self.store.has(table):
            df = checkpoint(df)
            keys = df.select(*keyed_table.key)
            keys = (
                keys
                if replacing is None
                else keys.union(replacing.select(*keyed_table.key))
            )
            self._retire[table] = partitions.get_candidate_parts(
                self.store, table, keys
            )
            stale_keys = broadcast_if_small(
                keys.select(key.alias("outdated")), keys.count()
            )
            existing = self.store.read_parts(table, self._retire[table])
            df = df.union(
                existing.join(stale_keys, key == F.col("outdated"), "left_anti")
            )
        self.append(table, df)


def get_value_range(
    df: DataFrame, lower: Column, upper: Column
) -> tuple[Column, Column]:
    """Return ``min(lower)`` and ``max(upper)`` as literals, for Parquet predicate pushdown."""
    return _collect_literals(df.agg(F.min(lower), F.max(upper)))[1]


def _collect_literals(df: DataFrame) -> tuple[Row, list[Column]]:
    """Collect one row as strings and as typed literals. Strings avoid time zone conversion."""
    row = df.select([df[i].cast("string") for i in range(len(df.columns))]).first()
    return row, [
        F.lit(value).cast(field.dataType) for value, field in zip(row, df.schema)
    ]


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys``, adding min/max filters so the scan can skip row groups."""
    bounds = [agg(name) for name in keys.columns for agg in (F.min, F.max)]
    (n_keys, *_), (_, *bounds) = _collect_literals(keys.agg(F.count("*"), *bounds))
    for name, lower, upper in zip(keys.columns, bounds[::2], bounds[1::2]):
        df = df.where(F.col(name).between(lower, upper))
    return df.join(broadcast_if_small(keys, int(n_keys)), keys.columns, "left_semi")
