"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Most lines in a corpus are unique, and two Bloom filters keep them out of the shuffle. A hash that
is already in the *seen once* filter is added to the *seen twice* filter. Both are hash-partitioned
into slices, each built by one task, and only the second, much sparser filter is collected.
Lines that match it are *candidates*: only these are shuffled to compute exact counts and first
occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.llm.arrays import (
    RaggedArray,
    mix,
    parent_indices,
    run_starts,
    value_counts,
)
from waytrace.llm.frames import left_join_as_struct, doc_id, let, stored, text_or_empty
from waytrace.llm.tasks import (
    MIB,
    Columns,
    rebatch_by_key,
    map_partitions,
    map_texts,
    cache_per_worker,
)
from waytrace.llm.texts import hash_bytes, utf8_bytes
from waytrace.primitives.groups import salt_skewed_join
from waytrace.primitives.sizing import broadcast_if_small, fits_broadcast

_BATCH_BYTES = 4 * MIB
_ROWS_PER_INSERT = 256
# Offsets of the 6-bit hash fields that each select one bit in a filter's 64-bit word.
_BIT_FIELDS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilterConfig:
    """Sizing for the two Bloom filters: bits per corpus line, and lines per slice.

    The second filter is broadcast and capped at ``max_bytes``. These settings do not affect
    results: a higher false positive rate only sends more unique lines to the exact count.
    """

    once_bits: int = 16
    twice_bits: int = 4
    slice_lines: int = 2**20
    max_bytes: int = 64 * MIB


def remove_repeated_lines(
    docs: DataFrame,
    min_docs: int = 2,
    keep_first: bool = True,
    min_chars: int = 1,
    sizes: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_docs`` rows, and add ``n_lines, n_dropped``.

    Texts of any length are split on line feeds. A line's key is the line with ASCII whitespace
    trimmed and A to Z lowercased. Lines with keys shorter than ``min_chars`` code points are always
    kept. ``keep_first`` also keeps a key's first line in the row with the lowest id (nulls first).

    Every row is returned. A null text becomes empty and counts as one line. Rows that share an id
    are counted separately and ordered by text hash; those with identical text get the same result.
    Other columns are preserved, but existing ``n_lines`` and ``n_dropped`` columns are replaced.
    Empty input produces empty output.
    """
    candidates, repeated_keys = _find_repeated_lines(docs, min_docs, min_chars, sizes)
    if fits_broadcast(docs.sparkSession, repeated_keys.count()):
        lines = candidates.join(F.broadcast(repeated_keys), "digest")
    else:
        pair_counts = repeated_keys.select("digest", F.col("n_docs").alias("n_pairs"))
        candidates, repeated_keys, join_keys = salt_skewed_join(
            candidates, repeated_keys, pair_counts, ["place"]
        )
        lines = candidates.join(repeated_keys, join_keys)
    if keep_first:
        lines = lines.where(F.col("place") != F.col("first"))
    lines_by_row = lines.select("place.*").groupBy("doc_id", "text_key")
    lines_to_drop = stored(
        lines_by_row.agg(F.collect_set("line_no").alias("lines")), "dropped-lines"
    )
    n_dropped = lines_to_drop.agg(F.zeroifnull(F.sum(F.size("lines")))).first()[0]
    joined, match_col = left_join_as_struct(
        docs, broadcast_if_small(lines_to_drop, n_dropped), **_row_keys()
    )

    dropped_line_nos = F.col(match_col)["lines"]
    original_lines = F.split(text_or_empty(), "\n")

    def rebuild_text(text_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: text_lines[line_no]), "\n"
        )

    output_cols = {
        "text": F.when(dropped_line_nos.isNull(), text_or_empty()).otherwise(
            let(original_lines, rebuild_text)
        ),
        "n_lines": F.size(original_lines).cast("bigint"),
        "n_dropped": F.zeroifnull(F.array_size(dropped_line_nos)).cast("bigint"),
    }
    return joined.withColumns(output_cols).drop(match_col)


def suspected_lines(
    docs: DataFrame, min_chars: int = 1, sizes: BloomFilterConfig = BloomFilterConfig()
) -> DataFrame:
    """Return ``doc_id, text_key, line_no, key, is_first`` for lines whose key is in multiple rows.

    May include a few false positives. ``is_first`` marks a key's first occurrence within its row.
    """
    texts = docs.select(
        text_or_empty(), *[key.alias(name) for name, key in _row_keys().items()]
    )
    might_be_repeated = _build_duplicate_filter(texts.select("text"), min_chars, sizes)

    def find_candidates(batch: pa.RecordBatch) -> Columns:
        keys, rows, line_nos = _extract_line_keys(batch["text"], min_chars)
        indices = np.flatnonzero(might_be_repeated(_hash_keys(keys)))
        keys, rows = keys.take(indices), rows[indices]
        codes = keys.dictionary_encode().indices.to_numpy()
        is_first = np.zeros(len(indices), bool)
        is_first[np.unique(rows * len(indices) + codes, return_index=True)[1]] = True
        return {
            **{name: batch[name].take(rows) for name in ("doc_id", "text_key")},
            "line_no": line_nos[indices].astype(np.int32),
            "key": keys,
            "is_first": is_first,
        }

    schema = "doc_id bigint, text_key bigint, line_no int, key string, is_first boolean"
    return map_texts(texts, find_candidates, schema, _BATCH_BYTES)


def _find_repeated_lines(
    docs: DataFrame, min_docs: int, min_chars: int, sizes: BloomFilterConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines and the keys that occur in at least ``min_docs`` rows.

    Candidates carry their position (``place``); keys carry ``n_docs`` and their ``first`` position.
    Keys are shuffled as a SHA-256 ``digest``, so a long line costs no more than a short one.
    """
    if min_docs < 2:
        raise ValueError("a repeated line is in at least two documents")
    candidates = suspected_lines(docs, min_chars, sizes).select(
        F.unhex(F.sha2("key", 256)).alias("digest"),
        F.struct("doc_id", "text_key", "line_no").alias("place"),
        "is_first",
    )
    candidates = stored(candidates, "suspected-lines")
    counts = (
        candidates.where("is_first")
        .groupBy("digest")
        .agg(F.count("*").alias("n_docs"), F.min("place").alias("first"))
    )
    return candidates, stored(
        counts.where(F.col("n_docs") >= min_docs), "repeated-lines"
    )


def _row_keys() -> dict[str, Column]:
    return {"doc_id": doc_id(), "text_key": F.xxhash64(text_or_empty())}


def _extract_line_keys(
    column: pa.Array, min_chars: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return keys of at least ``min_chars`` code points, with their row indices and line numbers."""
    lines = pc.split_pattern(pc.ascii_lower(column), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    offsets = lines.offsets.to_numpy()
    indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    rows = parent_indices(offsets)[indices]
    return keys.take(indices), rows, indices - offsets[rows]


def _hash_keys(keys: pa.Array) -> np.ndarray:
    key_bytes = utf8_bytes(keys)
    return hash_bytes(key_bytes.values, key_bytes.offsets[:-1], key_bytes.offsets[1:])


class _BloomFilter:
    """A blocked Bloom filter, partitioned into slices, that stores all bits of a hash in one word."""

    def __init__(self, n_slices: int, n_words: int):
        self.words = np.zeros((n_slices, n_words), np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._bits(hashes))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = self._bits(hashes)
        return self.words[word_indices] & masks == masks

    def _bits(
        self, hashes: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        (n_slices, n_words), mixed = self.words.shape, mix(hashes)
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (mixed >> shift & 63) for shift in _BIT_FIELDS]
        )
        return (hashes % n_slices, (mixed >> 24) % n_words), masks


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int, sizes: BloomFilterConfig
) -> Callable[[np.ndarray], np.ndarray]:
    """Build both Bloom filters and return the seen-twice membership test for use in tasks."""
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    n_lines = texts.agg(F.sum(n_newlines + 1)).first()[0] or 1
    max_words = max(sizes.max_bytes // 8, 1)
    n_slices = min(math.ceil(n_lines / sizes.slice_lines), max_words)
    n_once_words = math.ceil(n_lines * sizes.once_bits / 64 / n_slices)
    n_twice_words = min(
        math.ceil(n_lines * sizes.twice_bits / 64 / n_slices), max_words // n_slices
    )

    def hash_lines_by_slice(batch: pa.RecordBatch) -> Columns:
        """Emit each hash once per row containing it, at most twice per batch to avoid hot keys."""
        keys, rows, _ = _extract_line_keys(batch["text"], min_chars)
        hashes = _hash_keys(keys)
        order = np.argsort(hashes, kind="stable")
        unique_hashes, n_rows = value_counts(
            hashes[order][run_starts(hashes[order], rows[order])]
        )
        hashes = np.concatenate([unique_hashes, unique_hashes[n_rows > 1]])
        hashes = hashes[np.argsort(hashes % n_slices)]
        slice_ids, slice_starts = np.unique(hashes % n_slices, return_index=True)
        packed = RaggedArray(hashes, np.append(slice_starts, len(hashes))).to_binary()
        return {"slice": slice_ids.astype(np.int64), "hashes": packed}

    def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        insert_batches = rebatch_by_key(batches, ["slice"], _ROWS_PER_INSERT)
        for slice_id, slice_batches in groupby(
            insert_batches, lambda batch: batch["slice"][0].as_py()
        ):
            seen_once = _BloomFilter(1, n_once_words)
            seen_twice = _BloomFilter(1, n_twice_words)
            for batch in slice_batches:
                hashes = np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.uint64)
                hashes, counts = value_counts(hashes)
                seen_twice.add(hashes[(counts > 1) | seen_once.has(hashes)])
                seen_once.add(hashes)
            yield {"slice": [slice_id], "words": [seen_twice.words.tobytes()]}

    hashes_by_slice = map_texts(
        texts, hash_lines_by_slice, "slice bigint, hashes binary", _BATCH_BYTES
    )
    hashes_by_slice = hashes_by_slice.repartition("slice").sortWithinPartitions("slice")
    merged_filter = _BloomFilter(n_slices, n_twice_words)
    for slice_id, words in map_partitions(
        hashes_by_slice, build_slices, "slice bigint, words binary"
    ).collect():
        merged_filter.words[slice_id] = np.frombuffer(words, np.uint64)
    get_filter = cache_per_worker(texts.sparkSession, lambda: merged_filter)
    return lambda hashes: get_filter().has(hashes)
