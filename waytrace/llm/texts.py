"""Vectorized word splitting and hashing over a batch of texts stored as one UTF-8 byte array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from waytrace.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch. The ranges of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def utf8_bytes(column: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each string's bytes. Nulls are treated as empty strings."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def find_byte_runs(texts: RaggedArray, byte_classes: np.ndarray) -> Spans:
    """Return the maximal runs of same-class bytes within each text, skipping class 0."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    in_run = byte_classes.astype(bool, copy=False)
    starts = np.flatnonzero(is_boundary[:-1] & in_run)
    ends = np.flatnonzero(is_boundary[1:] & in_run) + 1
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def words(texts: RaggedArray) -> Spans:
    """Return the spans of words delimited by ASCII whitespace."""
    return find_byte_runs(texts, ~is_whitespace(texts.values))


def hash_words(column: pa.Array) -> RaggedArray:
    """Return a 64-bit hash for each word of each string."""
    texts = utf8_bytes(column)
    word_spans = words(texts)
    return RaggedArray(
        hash_bytes(texts.values, word_spans.starts, word_spans.ends), word_spans.offsets
    )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lane(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        return mix(
            mix(lanes[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_lane(starts, ends)
    long_ranges = np.flatnonzero(ends - starts > 8)
    n_extra_lanes = (ends[long_ranges] - starts[long_ranges] - 1) // 8
    lane_starts = np.repeat(starts[long_ranges], n_extra_lanes) + 8 * concat_ranges(
        1, n_extra_lanes
    )
    lane_hashes = hash_lane(lane_starts, np.repeat(ends[long_ranges], n_extra_lanes))
    hashes[long_ranges] += np.add.reduceat(
        lane_hashes, lengths_to_offsets(n_extra_lanes)[:-1]
    )
    return hashes


def pre_tokenize(
    texts: RaggedArray, punctuation: bytes = b""
) -> tuple[pa.Array, RaggedArray]:
    """Split texts into words with leading whitespace, and before ``punctuation`` that follows a-z.

    Returns the distinct pre-tokens, and each text as a list of indices into them. A run of
    whitespace is never split, even if it contains Unicode spaces.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    # The second-to-last byte of every non-ASCII whitespace character is one of these.
    is_boundary[
        after_multibyte[
            np.isin(data[after_multibyte - 2], (0x80, 0x81, 0x9A, 0xA0, 0xC2))
        ]
    ] = False
    if punctuation:
        after_letter = (
            np.flatnonzero((data[:-1] - ord("a") < 26) & (data[1:] - ord("!") < 32)) + 1
        )
        is_boundary[after_letter[np.isin(data[after_letter], list(punctuation))]] = True
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = (
        RaggedArray(data, boundaries).to_binary(pa.string()).dictionary_encode()
    )
    return pre_tokens.dictionary, RaggedArray(
        pre_tokens.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )


def to_code_point_positions(
    texts: RaggedArray, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in the batch to code point offsets within the texts at ``rows``."""
    continuations = np.flatnonzero((texts.values & 0xC0) == 0x80)
    text_starts = texts.offsets[rows]
    n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
        continuations, text_starts
    )
    return positions - text_starts - n_continuations
