"""Deduplicate repeated passages using content-defined chunking.

A rolling gear hash is computed over the bytes, and in each sliding window of words the word with
the minimum hash ends a chunk. Boundaries therefore depend only on local content: an insertion
shifts only the nearby ones. A single short chunk can recur by chance, so each digest covers a run
of consecutive chunks with a minimum word count. Equal digests then imply a long exact duplicate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.llm import arrays
from waytrace.llm.arrays import RaggedArray
from waytrace.llm.frames import (
    left_join_as_struct,
    doc_id,
    stored,
    text_key,
    text_or_empty,
)
from waytrace.llm.spans import merge_spans, replace_spans
from waytrace.llm.tasks import MIB, Columns, rebatch_by_bytes, map_partitions
from waytrace.llm.texts import Spans, hash_bytes, is_whitespace, utf8_bytes, words
from waytrace.llm.workspace import brief_shuffles
from waytrace.primitives.sizing import broadcast_if_small

# The hash shifts four bits per byte, so its 32 bits cover the last eight bytes: at most four words.
_SHIFT, _MEMORY = 4, 8
_BYTES = np.arange(256)
_GEARS = arrays.random_uint64(256).astype(np.uint32)[
    np.where(is_whitespace(_BYTES), ord(" "), _BYTES)
]

_DOCUMENT = ["doc_id", "text_key"]
_RUN = """
    digest bigint, check int, doc_id bigint, text_key bigint, start_byte int, n_bytes int,
    fate tinyint
"""
# Duplicate status of a run (the `fate` column): no known duplicate, first occurrence of a
# duplicate, duplicate within the same document, or duplicate of an earlier document.
_ALONE, _ORIGINAL, _ECHO, _REPEAT = range(4)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Every duplicate of at least ``passage_words`` words is detected. A chunk has at most
    ``max_chunk_words`` words.
    """

    passage_words: int = 50
    max_chunk_words: int = 9

    def __post_init__(self):
        if self.run_words < 1:
            raise ValueError("chunks this long cannot find passages this short")

    @property
    def run_words(self) -> int:
        """Minimum words of a passage covered by whole chunks; the shortest duplicate removed."""
        return self.passage_words - 2 * self.max_chunk_words - _MEMORY // 2 + 1

    def borders(self, texts: RaggedArray, word_spans: Spans) -> np.ndarray:
        """Return the index of each chunk's first word, followed by the total word count."""
        n_words = len(word_spans.starts)
        width = self.max_chunk_words
        sort_keys = _gear_hashes(texts, word_spans).astype(np.uint64) << 32
        sort_keys |= np.arange(n_words, dtype=np.uint64)
        minima = sort_keys[: max(n_words - width + 1, 0)].copy()
        for step in range(1, width):
            np.minimum(minima, sort_keys[step : step + len(minima)], out=minima)
        n_windows = np.maximum(np.diff(word_spans.offsets) - width + 1, 0)
        is_boundary = np.zeros(n_words + 1, bool)
        is_boundary[
            minima[arrays.concat_ranges(word_spans.offsets[:-1], n_windows)].astype(
                np.uint32
            )
            + 1
        ] = True
        is_boundary[word_spans.offsets] = True
        return np.flatnonzero(is_boundary)


def remove_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and removal details for every row.

    A passage is kept at its first occurrence in the document with the lowest id and removed
    everywhere else, except for a few words at its edges that do not fill a chunk. ``removed`` lists
    the removed spans as ``start`` and ``end`` UTF-8 byte offsets into the original text, and
    ``removed_chars`` is their total length in characters. ``shares_passage`` is true if the
    document has a passage in common with another, regardless of which one keeps it.

    Texts are never truncated, and null and empty texts are unchanged. Rows with the same id are not
    deduplicated against each other. Rows with a null id rank last, ordered by a hash of their text.
    Other columns are ignored.
    """
    runs = _find_duplicate_runs(docs, config).repartition(*_DOCUMENT)
    shares_passage = F.max(F.col("fate") != _ECHO).alias("shares")
    spans = merge_spans(
        runs.withColumn("goes", F.col("fate") >= _ECHO),
        [*_DOCUMENT, "goes"],
        shares_passage,
    )
    removed = F.first(F.when(F.col("goes"), F.col("spans")), ignorenulls=True)
    removals = spans.groupBy(_DOCUMENT).agg(
        removed.alias("removed"), F.max("shares").alias("shares")
    )
    with brief_shuffles(docs.sparkSession):
        removals = stored(removals, "cuts")
    n_entries = (
        removals.agg(F.sum(F.zeroifnull(F.array_size("removed")) + 1)).first()[0] or 0
    )
    removals = broadcast_if_small(removals, n_entries)
    joined, match_col = left_join_as_struct(
        docs, removals, doc_id=_doc_id_or_fallback(), text_key=text_key()
    )
    removed = F.col(match_col)["removed"]
    return joined.select(
        doc_id(),
        replace_spans(F.col("text"), removed, "").alias("text"),
        F.col(match_col)["shares"].eqNullSafe(True).alias("shares_passage"),
        F.coalesce(removed, F.array()).alias("removed"),
        F.length(text_or_empty()).alias("removed_chars"),
    ).withColumn(
        "removed_chars",
        (F.col("removed_chars") - F.length(text_or_empty())).cast("bigint"),
    )


def _doc_id_or_fallback() -> Column:
    fallback_id = F.lit(2**63 - 1) - F.pmod(F.xxhash64(text_or_empty()), F.lit(2**60))
    return F.coalesce(doc_id(), fallback_id).alias("doc_id")


def _find_duplicate_runs(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the byte ranges that occur more than once, with their duplicate status in ``fate``."""

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        deduplicated = rebatch_by_bytes(map(_deduplicate_rows, batches), 4 * MIB)
        return _resolve_local_duplicates(
            _digest_runs(batch, config) for batch in deduplicated
        )

    runs = map_partitions(
        docs.select(_doc_id_or_fallback(), text_key(), text_or_empty()),
        digest_partition,
        _RUN,
    )
    digest_window = Window.partitionBy("digest", "check")
    min_id = F.min("doc_id").over(digest_window)
    max_id = F.max("doc_id").over(digest_window)
    status = F.when(F.col("doc_id") > min_id, _REPEAT).when(
        F.col("doc_id") < max_id, _ORIGINAL
    )
    return runs.select(
        *_DOCUMENT,
        "start_byte",
        (F.col("start_byte") + F.col("n_bytes")).alias("end_byte"),
        F.greatest("fate", status).alias("fate"),
    ).where(F.col("fate") != _ALONE)


def _deduplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per id and text, since identical rows have the same spans removed."""
    is_duplicate = batch.select(_DOCUMENT).to_pandas().duplicated().to_numpy()
    return batch.filter(~is_duplicate) if is_duplicate.any() else batch


def _digest_runs(batch: pa.RecordBatch, config: ChunkingConfig) -> Columns:
    """Compute each chunk run's 96-bit digest and position, and flag within-document duplicates."""
    texts = utf8_bytes(batch["text"])
    word_spans = words(texts)
    runs = np.stack(
        _find_chunk_runs(
            config.borders(texts, word_spans), word_spans.offsets, config.run_words
        )
    )
    rows, start_words, end_words = runs[:, np.argsort(runs[1], kind="stable")]
    hashes = hash_bytes(texts.values, word_spans.starts, word_spans.ends)
    digests, checksums = (
        arrays.range_hashes(hashes, start_words, end_words, base)
        for base in arrays.MIX_MULTIPLIERS
    )
    starts = word_spans.starts[start_words]
    ends = np.minimum(
        np.append(word_spans.starts, len(texts.values))[end_words],
        texts.offsets[rows + 1],
    )
    is_duplicate = (
        pd.Series(arrays.mix(digests) + rows.view(np.uint64)).duplicated().to_numpy()
    )
    # Within-document duplicates are resolved, so salt their digests with the id and position.
    doc_ids = batch["doc_id"].to_numpy()[rows]
    for salt in doc_ids, starts:
        digests[is_duplicate] = arrays.mix(
            digests[is_duplicate] + salt[is_duplicate].view(np.uint64)
        )
    return {
        "fate": np.where(is_duplicate, _ECHO, _ALONE).astype(np.int8),
        "digest": digests,
        "check": (checksums >> 32).astype(np.int32),
        "doc_id": doc_ids,
        "text_key": batch["text_key"].take(rows),
        "start_byte": starts - texts.offsets[rows],
        "n_bytes": ends - starts,
    }


def _resolve_local_duplicates(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Resolve duplicates within a partition and salt their digests with the document id.

    A run stays cached as long as each subsequent batch repeats it. This limits skew: however common
    a passage is, only rows that lower the task's minimum id for it are shuffled by its unsalted
    digest.
    """
    cached_digests = np.empty(0, np.uint64)
    cached_ids = np.empty(0, np.int64)
    for runs in batches:
        batch_slice = slice(len(runs["digest"]))
        digests = np.append(runs["digest"], cached_digests)
        doc_ids = np.append(runs["doc_id"], cached_ids)
        groups = pd.Series(doc_ids).groupby(digests, sort=False)
        is_duplicate = doc_ids > groups.transform("min").to_numpy()
        recurs_later = doc_ids < groups.transform("max").to_numpy()
        cached_digests = digests[recurs_later & ~is_duplicate]
        cached_ids = doc_ids[recurs_later & ~is_duplicate]
        digests[is_duplicate] = arrays.mix(
            digests[is_duplicate] + doc_ids[is_duplicate].view(np.uint64)
        )
        statuses = np.select(
            [is_duplicate[batch_slice], recurs_later[batch_slice]],
            [_REPEAT, _ORIGINAL],
            runs["fate"],
        )
        yield {
            **runs,
            "digest": digests[batch_slice].view(np.int64),
            "fate": statuses.astype(np.int8),
        }


def _find_chunk_runs(
    boundaries: np.ndarray, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Find the shortest runs of at least ``min_words`` that start or end at each chunk boundary.

    Returns the row index, first word and exclusive end word of each run.
    """
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + min_words <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[np.searchsorted(boundaries, starts + min_words)]
    # Skip boundaries where a forward run ends: the shortest run ending there is already included.
    backward_ends = boundaries[1:][~np.isin(boundaries[1:], ends)]
    backward_rows = np.searchsorted(offsets, backward_ends) - 1
    in_bounds = backward_ends - min_words >= offsets[backward_rows]
    backward_rows = backward_rows[in_bounds]
    backward_ends = backward_ends[in_bounds]
    backward_starts = boundaries[
        np.searchsorted(boundaries, backward_ends - min_words, "right") - 1
    ]
    return (
        np.append(rows, backward_rows),
        np.append(starts, backward_starts),
        np.append(ends, backward_ends),
    )


def _gear_hashes(texts: RaggedArray, word_spans: Spans) -> np.ndarray:
    """Return the rolling ``hash = (hash << 4) + gear[byte]`` at each word's end, reset per text."""
    rolling = np.zeros(len(texts.values) + 1, np.uint32)
    rolling[1:] = _GEARS[texts.values]
    stride = 1
    while stride < _MEMORY:
        rolling[stride:] += rolling[:-stride] << (_SHIFT * stride)
        stride *= 2
    hashes = rolling[word_spans.ends]
    text_starts = texts.offsets[arrays.parent_indices(word_spans.offsets)]
    near_start = np.flatnonzero(word_spans.ends - text_starts < _MEMORY)
    prefix_lengths = (word_spans.ends[near_start] - text_starts[near_start]).astype(
        np.uint32
    )
    hashes[near_start] -= rolling[text_starts[near_start]] << (_SHIFT * prefix_lengths)
    return hashes
