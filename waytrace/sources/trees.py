"""Distributed listing and reading of the track and label files in a directory tree.

Spark's built-in file sources list directories on the driver and skip files that are empty or whose
names start with ``_`` or ``.``. This module lists and reads files on the executors using Arrow file
systems, so no file is skipped. Only the listing of user directories runs in a single task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import waytrace
from waytrace.primitives.sizing import prepare_lookup_table, get_shuffle_partitions
from waytrace.schema import TRACK_BLOCKS
from waytrace.sources.scratch import checkpoint

# Pickle the readers by value, so executors need Arrow installed but not this package.
cloudpickle.register_pickle_by_value(waytrace)

# Directory and file names in a delivery.
LABELED_IDS_FILE = "labeled_ids.txt"
DATA_FOLDER = "Data"
LABEL_FILE = "labels.txt"
TRACK_FOLDER = "Trajectory"
TRACK_SUFFIX = ".plt"

# Larger files are split into line-aligned blocks that are read in parallel.
BLOCK_BYTES = 8 << 20

_FILE_KEY = ["user_id", "file_name"]
_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_PEEK_BYTES = 1 << 12
_BATCH_ROWS = 4096


def list_files(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """List track and label files as ``user_id, file_name, n_bytes``, optionally for one user."""

    def list_users(system: fs.FileSystem, root: str, _: int) -> Iterator[tuple]:
        entries = [] if user_id else system.get_file_info(fs.FileSelector(root))
        names = [
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        ]
        return zip([user_id] if user_id else names)

    user_dirs = _map_with_file_system(
        spark.range(1, numPartitions=1), data_dir, list_users, "user_id string"
    )
    user_dirs = user_dirs.repartition(
        1 if user_id else get_shuffle_partitions(spark), "user_id"
    )
    schema = "user_id string, file_name string, n_bytes bigint"
    return checkpoint(
        _map_with_file_system(user_dirs, data_dir, _list_user_files, schema)
    )


def read_blocks(
    listing: DataFrame, data_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files as ``TRACK_BLOCKS`` rows. An empty file yields one empty block."""
    last_block = F.greatest(F.ceil(F.col("n_bytes") / block_bytes) - 1, F.lit(0))
    blocks = listing.withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    blocks = blocks.repartition(
        get_shuffle_partitions(listing.sparkSession), *_FILE_KEY, "block"
    )
    return _map_with_file_system(
        blocks, data_dir, partial(_read_block, block_bytes), TRACK_BLOCKS.schema
    )


def read_lines(listing: DataFrame, data_dir: str) -> DataFrame:
    """Read the listed files as one row per line; see ``split_blocks_into_lines`` for the schema."""
    large_files = listing.where(F.col("n_bytes") > BLOCK_BYTES)
    large_file_blocks = (
        None if large_files.isEmpty() else read_blocks(large_files, data_dir)
    )
    return split_blocks_into_lines(read_blocks(listing, data_dir), large_file_blocks)


def split_blocks_into_lines(
    blocks: DataFrame, large_file_blocks: DataFrame | None
) -> DataFrame:
    """Explode blocks into ``user_id, file_name, line_no, line`` rows.

    An empty file yields a single row with ``line_no`` 0 and a null ``line``.
    ``large_file_blocks`` holds the blocks of multi-block files, or is None if there are none.
    """
    line_offset = F.lit(0)
    if large_file_blocks is not None:
        running_total = F.sum("n_lines").over(
            Window.partitionBy(_FILE_KEY).orderBy("block")
        )
        counts = large_file_blocks.select(
            *_FILE_KEY, "block", F.size(split_block_content()).alias("n_lines")
        )
        counts = prepare_lookup_table(
            counts.withColumn("lines_before", running_total - F.col("n_lines"))
        )
        blocks = blocks.join(counts, [*_FILE_KEY, "block"], "left")
        line_offset = F.zeroifnull("lines_before")
    lines = F.posexplode_outer(split_block_content()).alias("index", "line")
    return (
        blocks.select(*_FILE_KEY, "block", line_offset.alias("lines_before"), lines)
        .where("index IS NOT NULL OR block = 0")
        .selectExpr(
            *_FILE_KEY, "coalesce(lines_before + index + 1L, 0) AS line_no", "line"
        )
    )


def split_block_content() -> Column:
    """Split a block's ``content`` into an array of lines on LF, CRLF or CR."""
    ends_with_newline = "int(substring(content, -1) IN (X'0A', X'0D'))"
    terminator_length = f"if(substring(content, -2) = X'0D0A', 2, {ends_with_newline})"
    text = f"string(substring(content, 1, length(content) - {terminator_length}))"
    lines = rf"split(replace(replace({text}, '\r\n', '\n'), '\r', '\n'), '\n')"
    return F.expr(f"if(length(content) = 0, array(), {lines})")


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified path to an Arrow file system and the path within it."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(/.*)", path
    ).groups()
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(fs_path)}")


def _map_with_file_system(
    df: DataFrame,
    base_dir: str,
    func: Callable[..., Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map ``func(system, root, *row)`` over ``df``, emitting Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_file_system(base_dir)
        buffer, n_bytes = [], 0
        for row in (row.values() for batch in batches for row in batch.to_pylist()):
            for record in func(system, root, *row):
                if len(buffer) >= _BATCH_ROWS or n_bytes >= BLOCK_BYTES:
                    yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                    buffer, n_bytes = [], 0
                buffer.append(record)
                n_bytes += len(record[-1]) if isinstance(record[-1], bytes) else 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _list_user_files(system: fs.FileSystem, root: str, user_id: str) -> Iterator[tuple]:
    paths = [f"{root}/{user_id}/{name}" for name in (LABEL_FILE, TRACK_FOLDER)]
    label_file, track_dir = system.get_file_info(paths)
    has_tracks = track_dir.type == fs.FileType.Directory
    entries = (
        system.get_file_info(fs.FileSelector(track_dir.path)) if has_tracks else []
    )
    for file in label_file, *[
        file for file in entries if file.path.endswith(TRACK_SUFFIX)
    ]:
        if file.is_file:
            yield user_id, file.base_name, file.size


def _read_block(
    block_bytes: int,
    system: fs.FileSystem,
    root: str,
    user_id: str,
    name: str,
    size: int,
    block: int,
) -> Iterator[tuple]:
    relative_path = name if name == LABEL_FILE else f"{TRACK_FOLDER}/{name}"
    with system.open_input_file(f"{root}/{user_id}/{relative_path}") as file:
        start, end = (
            _find_line_start(file, n * block_bytes, size) for n in (block, block + 1)
        )
        yield user_id, name, block, file.read_at(end - start, start)


def _find_line_start(file: pa.NativeFile, position: int, size: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size."""
    if position == 0:
        return 0
    for offset in range(position - 1, size, _PEEK_BYTES):
        if line_end := _LINE_END.search(file.read_at(_PEEK_BYTES + 1, offset)):
            return offset + line_end.end()
    return size
