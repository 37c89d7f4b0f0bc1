"""Pack examples into training sequences under multiple capacity limits.

A sequence is a bin with three capacities: tokens, segments, and loss tokens. The dot-product
heuristic for vector bin packing fills one bin at a time, always choosing the piece whose demand
vector best aligns with the remaining capacity. This pairs prompt-heavy with answer-heavy
examples, so no limit is reached long before the others.

Each task packs the examples it encodes, one pool at a time, so token ids are never shuffled.
To mix sources within sequences, repartition the texts first; they are smaller than their token ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waytrace.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from waytrace.llm.encoding import ID_TYPE, broadcast_encoder
from waytrace.llm.frames import doc_id, text_or_empty
from waytrace.llm.tasks import MIB, Columns, rebatch_by_bytes, map_partitions

_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary
"""
_SEGMENT_FIELDS = ["offset", "length", "loss_tokens", "doc_id", "start", "doc_tokens"]
_SEQUENCES_PER_TASK = 2**33
_TOKENS_PER_BATCH = 2**20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """Encode, split and pack examples into training rows of ``sequence_id, segments, ids``.

    Combines ``encode_and_split_examples`` and ``pack_pieces``. ``segments`` lists each piece's
    ``offset, length, loss_tokens, doc_id``, from which attention and loss masks can be derived,
    and its ``start`` within the example's ``doc_tokens``. ``ids`` is padded to the token limit
    unless its length is already a power of two. Empty input produces no sequences.
    """
    examples, split_batches = _build_split_kernel(
        docs, tokenizer_path, end_id, limits, prompt
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for pool in _assign_sequences(split_batches(batches), limits, pool_size):
            yield from _assemble_sequences(pool, pad_id, limits.tokens)

    segment_schema = ", ".join(f"{name}: bigint" for name in _SEGMENT_FIELDS)
    schema = f"sequence_id bigint, segments array<struct<{segment_schema}>>, ids binary"
    return map_partitions(examples, pack_partition, schema)


def encode_and_split_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Encode examples of any length and split those that exceed the sequence limits into pieces.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``,
    then ``end_id``. All non-prompt tokens contribute to the loss. Returns ``doc_id, start, length,
    loss_tokens, doc_tokens, ids`` for each piece; the loss tokens come last within a piece.

    Null strings are treated as empty, so every row produces at least one piece, even if its id is
    null or duplicated. Other columns are ignored.
    """
    examples, split_batches = _build_split_kernel(
        docs, tokenizer_path, end_id, limits, prompt
    )
    return map_partitions(
        examples,
        lambda batches: map(_batch_to_columns, split_batches(batches)),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 4096
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on ``length`` and ``loss_tokens``.

    Each partition is packed in independent pools of ``pool_size`` pieces. Sequence ids are unique
    but not consecutive. Ties between equal-sized pieces are broken by ``doc_id`` and ``start``, and
    duplicate rows are each assigned a position. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are replaced. A piece over the limits raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return map_partitions(
        pieces,
        lambda batches: map(
            _batch_to_columns, _assign_sequences(batches, limits, pool_size)
        ),
        schema,
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per ``pack_examples`` segment, with ``sequence_id`` and ``ids_crc32``."""

    def with_checksum(segment: Column) -> Column:
        byte_offset, n_bytes = (
            segment[name] * ID_TYPE.itemsize for name in ("offset", "length")
        )
        ids = F.col("ids").substr((byte_offset + 1).cast("int"), n_bytes.cast("int"))
        return segment.withField("ids_crc32", F.crc32(ids))

    return sequences.select(
        "sequence_id", F.inline(F.transform("segments", with_checksum))
    )


def _build_split_kernel(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    prompt: str | None,
) -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """Return the projected input and the kernel that encodes and splits its batches into pieces."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        answers = get_encoder().encode(batch["text"], end_id)
        ids = answers.values
        prompt_lengths = np.zeros(len(answers), np.int64)
        if prompt:
            prompts = get_encoder().encode(batch["prompt"])
            prompt_lengths = prompts.lengths
            ids = np.insert(
                ids, np.repeat(answers.offsets[:-1], prompt_lengths), prompts.values
            )
        doc_lengths = prompt_lengths + answers.lengths
        min_limit = min(limits.tokens, limits.loss_tokens)
        strides = np.where(
            answers.lengths <= limits.loss_tokens, limits.tokens, min_limit
        )
        n_pieces = -(-doc_lengths // strides)
        rows = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        starts = concat_ranges(0, n_pieces) * strides[rows]
        lengths = np.minimum(strides[rows], doc_lengths[rows] - starts)
        pieces = {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "loss_tokens": np.clip(starts + lengths - prompt_lengths[rows], 0, lengths),
            "doc_tokens": doc_lengths[rows],
            "ids": RaggedArray(ids, lengths_to_offsets(lengths)).to_binary(),
        }
        return pa.record_batch(pieces)

    prompt_cols = [text_or_empty(prompt).alias("prompt")] if prompt else []
    examples = docs.select(doc_id(), text_or_empty(), *prompt_cols)
    return examples, lambda batches: map(
        encode_and_split, rebatch_by_bytes(batches, 2 * MIB)
    )


def _batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns))


def _iter_pools(batches: Batches, pool_size: int) -> Batches:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= pool_size:
            combined = pa.concat_batches(buffered) if len(buffered) > 1 else buffered[0]
            buffered = [combined.slice(pool_size)]
            yield combined.slice(0, pool_size)
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


def _assign_sequences(
    pieces: Batches, limits: SequenceLimits, pool_size: int
) -> Batches:
    """Yield one batch per pool, sorted by the added ``sequence_id`` and ``offset`` columns."""
    next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    for pool in _iter_pools(pieces, pool_size):
        doc_order = np.lexsort((pool["start"], pool["doc_id"].fill_null(-(2**63))))
        lengths, loss_tokens = (
            pool[name].to_numpy()[doc_order] for name in ("length", "loss_tokens")
        )
        demands = np.stack([lengths, np.ones_like(lengths), loss_tokens])
        bins, offsets = _pack_bins(demands, np.array(astuple(limits)))
        bin_order = np.lexsort((offsets, bins))
        packed = pool.take(doc_order[bin_order]).append_column(
            "sequence_id", next_id + bins[bin_order]
        )
        yield packed.append_column("offset", offsets[bin_order])
        next_id += bins.max() + 1


def _pack_bins(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each ``demands`` column and its offset in the first capacity dimension.

    Each dimension is weighted by the number of bins it alone would need, so the scarcest dominates.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("a piece exceeds the limits; cut and pack with the same ones")
    weights = demands.sum(axis=1) / capacity.astype(float) ** 3
    shapes, shape_indices, n_remaining = np.unique(
        demands, axis=1, return_inverse=True, return_counts=True
    )
    queue = np.argsort(shape_indices.ravel(), kind="stable")
    queue_ends = np.cumsum(n_remaining)
    shapes = np.ascontiguousarray(shapes)
    weighted_shapes = shapes * weights[:, None]

    bins, offsets = np.empty((2, demands.shape[1]), np.int64)
    current_bin, free_capacity = 0, capacity
    for _ in range(len(bins)):
        scores = (free_capacity @ weighted_shapes) * (
            shapes <= free_capacity[:, None]
        ).all(axis=0)
        best_shape = scores.argmax()
        if not scores[best_shape]:
            current_bin = current_bin + 1
            free_capacity = capacity
            best_shape = (free_capacity @ weighted_shapes).argmax()
        piece_idx = queue[queue_ends[best_shape] - n_remaining[best_shape]]
        bins[piece_idx], offsets[piece_idx] = (
            current_bin,
            capacity[0] - free_capacity[0],
        )
        free_capacity = free_capacity - shapes[:, best_shape]
        n_remaining[best_shape] -= 1
        if not n_remaining[best_shape]:
            weighted_shapes[:, best_shape] = 0
    return bins, offsets


def _assemble_sequences(
    pool: pa.RecordBatch, pad_id: int, max_tokens: int
) -> Iterator[Columns]:
    """Yield the sequences of a packed pool in batches of a few megabytes."""
    bounds = np.append(
        np.flatnonzero(run_starts(pool["sequence_id"].to_numpy())), len(pool)
    )
    batch_size = max(_TOKENS_PER_BATCH // max_tokens, 1)
    for start in range(0, len(bounds) - 1, batch_size):
        batch_bounds = bounds[start : start + batch_size + 1]
        pieces = pool.slice(batch_bounds[0], batch_bounds[-1] - batch_bounds[0])
        batch_bounds = batch_bounds - batch_bounds[0]
        n_tokens = RaggedArray(pieces["length"].to_numpy(), batch_bounds).sums()
        sequence_offsets = lengths_to_offsets(
            np.where(np.bitwise_count(n_tokens) == 1, n_tokens, max_tokens)
        )
        ids = np.full(sequence_offsets[-1], pad_id, ID_TYPE)
        piece_offsets = (
            np.repeat(sequence_offsets[:-1], np.diff(batch_bounds))
            + pieces["offset"].to_numpy()
        )
        for offset, piece_bytes in zip(piece_offsets.tolist(), pieces["ids"]):
            piece = np.frombuffer(piece_bytes.as_buffer(), ID_TYPE)
            ids[offset : offset + len(piece)] = piece
        segments = pieces.select(_SEGMENT_FIELDS).to_struct_array()
        yield {
            "sequence_id": pieces["sequence_id"].take(batch_bounds[:-1]),
            "segments": pa.ListArray.from_arrays(
                pa.array(batch_bounds, pa.int32()), segments
            ),
            "ids": RaggedArray(ids, sequence_offsets).to_binary(),
        }
