"""Build the manifest for an archive of track files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.schema import MANIFEST
from waytrace.sources.trees import split_block_content

_FILE_KEY = ["user_id", "file_name"]


def manifest(blocks: DataFrame) -> DataFrame:
    """Compute each file's line count, byte count and SHA-256 from its archived blocks.

    SHA-256 digests cannot be merged, so the blocks of a multi-block file are streamed through a
    single task in order. Only multi-block files are shuffled.
    """
    blocks = blocks.withColumn("n_lines", F.size(split_block_content()).cast("bigint"))
    multi_block_files = prepare_lookup_table(
        blocks.where(F.col("block") == 1).select(_FILE_KEY)
    )
    single_block_manifest = blocks.join(
        multi_block_files, _FILE_KEY, "left_anti"
    ).select(
        *_FILE_KEY,
        "n_lines",
        F.length("content").cast("bigint"),
        F.sha2("content", 256),
    )
    sorted_blocks = (
        blocks.join(multi_block_files, _FILE_KEY)
        .repartition(*_FILE_KEY)
        .sortWithinPartitions(*_FILE_KEY, "block")
    )
    return sorted_blocks.mapInArrow(_digest_files, MANIFEST.schema).union(
        single_block_manifest
    )


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_key, blocks in groupby(rows, itemgetter(*_FILE_KEY)):
        digest, n_lines, n_bytes = hashlib.sha256(), 0, 0
        for block in blocks:
            digest.update(block["content"])
            n_lines += block["n_lines"]
            n_bytes += len(block["content"])
        row = *file_key, n_lines, n_bytes, digest.hexdigest()
        yield pa.record_batch(
            [[value] for value in row], schema=to_arrow_schema(MANIFEST.schema)
        )
