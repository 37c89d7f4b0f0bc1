"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes each change to new directories, called *parts*. A small manifest file then lists the
parts of every table, and readers use the latest manifest::

    <root>/parts/<random name>/*.parquet
    <root>/parts/<random name>/partition=<name>/*.parquet
    <root>/commits/0000000001.json

A job that stops before publishing its manifest has no visible effect. Parts are never rewritten or
deleted, so earlier versions stay readable. A plain directory of ``<table>.parquet`` files or
directories opens as version 0. A store supports a single writer; a concurrent one fails on commit.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waytrace.schema import STORED_TABLES, STRING, SchemaMismatch, Table
from waytrace.session import run_concurrently
from waytrace.sources import files, scratch

# A DataFrame with this extra column is written as one part per distinct value.
PARTITION_COLUMN = "partition"

_PLAIN_SUFFIX = ".parquet"
_PARTITION_FOLDER_PATTERN = rf"/{PARTITION_COLUMN}=([A-Za-z0-9_.-]+)"


class MissingTable(LookupError):
    """The requested table does not exist in the store."""


class ConcurrentChange(RuntimeError):
    """Another writer committed after this store was opened."""


@dataclass(frozen=True)
class StagedWrite:
    """Paths of parts that have been written but not yet committed."""

    paths: tuple[str, ...] = ()


class TableStore:
    """A snapshot of the tables under ``root`` at one version, the latest by default.

    Every read sees that snapshot. Only commits made through this instance advance it.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.version = self._newest_version() if version is None else version
        self._listing = self._read_listing()
        self._borrowed: list[Table] = []

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> TableStore:
        """Open the store at ``target``, or a new scratch store if no target is given."""
        return cls(spark, target or scratch.new_scratch_path(spark, "store"))

    @classmethod
    def for_change(
        cls, spark: SparkSession, source: str, target: str | None
    ) -> TableStore:
        """Open the store that a job should write its changes to.

        A ``target`` that already has tables is updated in place; it may be ``source`` itself. Any
        other target reads the tables of ``source`` until its first commit, which makes it a deep
        clone. Without a target, a shallow clone in scratch keeps referencing unchanged files.
        """
        store = cls.at(spark, target)
        if store.table_names():
            return store
        source_store = TableStore(spark, source)
        names = source_store.table_names()
        if not source_store.version:
            names = [table.name for table in STORED_TABLES if source_store.has(table)]
        entries = source_store._listing["tables"]
        store._listing["tables"] = {
            n: {**entries[n], "parts": source_store.paths(n)} for n in names
        }
        if target:
            store._borrowed = [source_store.describe(name) for name in names]
        else:
            store._publish(store._listing["tables"])
        return store

    @property
    def last_batch(self) -> int | None:
        """The ID of the last micro-batch committed to this store."""
        return self._listing["last_batch"]

    @property
    def notes(self) -> dict:
        """This version's commit metadata. It is not carried over to the next commit."""
        return self._listing["notes"]

    def table_names(self) -> list[str]:
        return sorted(self._listing["tables"])

    def has(self, table: Table) -> bool:
        return table.name in self._listing["tables"]

    def paths(self, name: str) -> list[str]:
        """Return the paths that make up a table, for use with any Parquet reader."""
        if name not in self._listing["tables"]:
            raise MissingTable(f"no table {name} in {self.root}")
        return [self._located(part) for part in self._listing["tables"][name]["parts"]]

    def describe(self, name: str) -> Table:
        """Return a table definition with the stored schema."""
        paths = [files.escape_glob(path) for path in self.paths(name)]
        schema_json = self._listing["tables"][name]["schema"]
        if schema_json:
            return Table(name, StructType.fromJson(schema_json))
        return Table(name, self.spark.read.parquet(*paths).schema)

    def read(self, table: Table) -> DataFrame:
        return self.read_parts(table, self.paths(table.name))

    def read_staged(self, table: Table, staged: StagedWrite) -> DataFrame:
        return self.read_parts(table, staged.paths)

    def read_parts(self, table: Table, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return table.empty(self.spark)
        paths = [files.escape_glob(self._located(part)) for part in parts]
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read_or_empty(self, table: Table) -> DataFrame:
        return self.read(table) if self.has(table) else table.empty(self.spark)

    def unused_parts(self) -> list[str]:
        """List paths this version does not reference: replaced parts and orphans of aborted jobs.

        This includes the store's initial plain files. Earlier versions may still reference them.
        """
        referenced = {path for name in self.table_names() for path in self.paths(name)}
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        names = files.list_matching_names(self.spark, self.root, f"*{_PLAIN_SUFFIX}")
        for name in files.list_matching_names(self.spark, f"{self.root}/parts"):
            part_dir = self._located(f"parts/{name}")
            subdirs = (
                files.list_matching_names(self.spark, part_dir, "*=*")
                if part_dir in referenced_parents
                else []
            )
            names += [f"{part_dir}/{subdir}" for subdir in subdirs] or [part_dir]
        return [path for path in map(self._located, names) if path not in referenced]

    def create(self, *tables: Table) -> None:
        """Create each of ``tables`` as an empty table if it does not exist."""
        missing = {table: StagedWrite() for table in tables if not self.has(table)}
        if missing:
            self.commit(replace=missing)

    def drop(self, *names: str) -> None:
        """Remove tables from the manifest. Their files are retained for earlier versions."""
        for name in names:
            self.paths(name)
        tables = {k: v for k, v in self._listing["tables"].items() if k not in names}
        self._publish(tables)

    def stage(self, table: Table, df: DataFrame) -> StagedWrite:
        """Write rows for ``table``. They are not visible to readers until committed."""
        part_dir = f"parts/{table.name}-{uuid.uuid4().hex}"
        path = self._located(part_dir)
        if PARTITION_COLUMN in table.columns or PARTITION_COLUMN not in df.columns:
            table.conform(df).write.parquet(path)
            return StagedWrite((part_dir,))
        df = table.extended(table.name, **{PARTITION_COLUMN: STRING}).conform(df)
        df.write.partitionBy(PARTITION_COLUMN).parquet(path)
        subdirs = files.list_matching_names(self.spark, path, f"{PARTITION_COLUMN}=*")
        return StagedWrite(tuple(f"{part_dir}/{name}" for name in subdirs))

    def stage_split(
        self, table: Table, df: DataFrame, condition: Column
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage the rows that match ``condition`` and the rest as two parts, in a single pass."""
        part_dir = f"parts/split-{uuid.uuid4().hex}"
        tagged = table.conform(df).withColumn(
            "side", F.when(condition, "yes").otherwise("no")
        )
        tagged.write.partitionBy("side").parquet(f"{self.root}/{part_dir}")
        subdirs = files.list_matching_names(
            self.spark, f"{self.root}/{part_dir}", "side=*"
        )
        matched, unmatched = (
            (f"{part_dir}/{s}",) if s in subdirs else ()
            for s in ("side=yes", "side=no")
        )
        return StagedWrite(matched), StagedWrite(unmatched)

    def commit(
        self,
        replace: Mapping[Table, DataFrame | StagedWrite] | None = None,
        append: Mapping[Table, DataFrame | StagedWrite] | None = None,
        batch_id: int | None = None,
        notes: dict | None = None,
        retire: Mapping[Table, Sequence[str]] | None = None,
    ) -> None:
        """Atomically overwrite some tables and append to others, creating any that are missing.

        ``retire`` removes some of a table's ``paths`` from the manifest. Combined with an append
        of their remaining rows, this rewrites only those parts.
        """
        replace, append = replace or {}, append or {}
        for table in append:
            self._check_appendable(table)
        tables = dict(self._listing["tables"])
        for table, paths in (retire or {}).items():
            entry, removed_paths = tables[table.name], set(paths)
            parts = [
                part
                for part in entry["parts"]
                if self._located(part) not in removed_paths
            ]
            tables[table.name] = {**entry, "parts": parts}
        replaced_names = {table.name for table in replace}
        tables_to_copy = [
            table for table in self._borrowed if table.name not in replaced_names
        ]
        copy_tasks = [
            partial(self._copied, table, tables[table.name]["parts"])
            for table in tables_to_copy
        ]
        for table, parts in zip(
            tables_to_copy, run_concurrently(self.spark, copy_tasks)
        ):
            tables[table.name] = {**tables[table.name], "parts": parts}
        for table, staged in self._stage_all({**replace, **append}).items():
            existing_parts = (
                tables[table.name]["parts"]
                if table in append and self.has(table)
                else []
            )
            tables[table.name] = {
                "schema": table.schema.jsonValue(),
                "parts": [*existing_parts, *staged.paths],
            }
        self._publish(tables, batch_id, notes)
        self._borrowed = []

    def _located(self, part: str) -> str:
        return part if ":/" in part else f"{self.root}/{part}"

    def _copied(self, table: Table, parts: Sequence[str]) -> list[str]:
        """Copy parts and return the new paths, preserving partitioning without a shuffle."""
        partitioned = {
            part for part in parts if re.search(f"{_PARTITION_FOLDER_PATTERN}$", part)
        }
        unpartitioned = [part for part in parts if part not in partitioned]
        dfs = [self.read_parts(table, unpartitioned)] if unpartitioned else []
        if partitioned:
            partition_value = F.regexp_extract(
                "_metadata.file_path", f"{_PARTITION_FOLDER_PATTERN}/[^/]+$", 1
            )
            dfs.append(
                self.read_parts(table, sorted(partitioned)).withColumn(
                    PARTITION_COLUMN, partition_value
                )
            )
        return [path for df in dfs for path in self.stage(table, df).paths]

    def _check_appendable(self, table: Table) -> None:
        if self.has(table) and self._listing["tables"][table.name]["schema"]:
            stored_schema = self.describe(table.name).schema.simpleString()
            if stored_schema != table.schema.simpleString():
                raise SchemaMismatch(f"{table.name} is stored as {stored_schema}")

    def _stage_all(
        self, changes: Mapping[Table, DataFrame | StagedWrite]
    ) -> dict[Table, StagedWrite]:
        unstaged = [
            table
            for table, data in changes.items()
            if not isinstance(data, StagedWrite)
        ]
        staged = run_concurrently(
            self.spark, [partial(self.stage, t, changes[t]) for t in unstaged]
        )
        return {**changes, **dict(zip(unstaged, staged))}

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read_listing(self) -> dict:
        if self.version:
            return json.loads(
                files.read_text(self.spark, self._commit_path(self.version))
            )
        names = files.list_matching_names(self.spark, self.root, f"*{_PLAIN_SUFFIX}")
        tables = {
            n.removesuffix(_PLAIN_SUFFIX): {"schema": None, "parts": [n]} for n in names
        }
        return {"tables": tables, "last_batch": None, "notes": {}}

    def _publish(
        self, tables: dict, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        last_batch = self.last_batch if batch_id is None else batch_id
        manifest = {"tables": tables, "last_batch": last_batch, "notes": notes or {}}
        try:
            files.write_text_atomically(
                self.spark, self._commit_path(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentChange(
                f"{self.root} changed after version {self.version}"
            ) from exc
        self.version += 1
        self._listing = manifest


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a single snapshot of the store at ``root``."""
    store = TableStore(spark, root)
    return [store.read(table) for table in tables]
