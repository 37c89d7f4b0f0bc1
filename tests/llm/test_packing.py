"""Tests for sequence packing: token preservation, limits and efficiency. Prompts are synthetic."""

import random
from collections import defaultdict
from dataclasses import astuple
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, table
from tests.support import get_executed_plan, rows
from waytrace.llm.encoding import ID_TYPE, resolve_tokenizer_path
from waytrace.llm.packing import (
    SequenceLimits,
    encode_and_split_examples,
    pack_pieces,
    pack_examples,
)

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint"


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def validate_sequences(packed, limits):
    sequences = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        assert sum(piece.length for piece in pieces) <= limits.tokens
        assert sum(piece.loss_tokens for piece in pieces) <= limits.loss_tokens
        assert len(pieces) <= limits.segments
    return sequences


def test_every_token_is_packed_exactly_once(spark, path):
    rng = random.Random(1)
    limits = SequenceLimits(256, 8, 256)
    tokenizer = Tokenizer.from_file(path)
    input_rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_prose(n, rng.randrange(150))) for n in range(200)],
    ]
    docs = documents(spark, input_rows).coalesce(2)
    packed = pack_pieces(
        encode_and_split_examples(docs, path, 1, limits), limits, pool_size=400
    ).collect()

    expected = []
    for doc_id, text in input_rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        starts = range(0, len(ids), 256)
        expected += [(doc_id, i, len(ids), ids[i : i + 256].tobytes()) for i in starts]
    actual = [(row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in packed]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    sequences = validate_sequences(packed, limits)
    assert sum(row.length for row in packed) > 0.99 * 256 * len(sequences)
    sequences_df = pack_examples(docs, path, 1, 9, limits, pool_size=400)
    assert "Exchange" not in get_executed_plan(sequences_df)
    for sequence in sequences_df.collect():
        pieces = sequences.pop(sequence.sequence_id)
        for segment, piece in zip(sequence.segments, pieces, strict=True):
            assert segment.asDict().items() <= piece.asDict().items()
        token_bytes = b"".join(piece.ids for piece in pieces)
        n_tokens = len(token_bytes) // 4
        n_padding = 0 if n_tokens.bit_count() == 1 else 256 - n_tokens
        assert sequence.ids == token_bytes + np.full(n_padding, 9, ID_TYPE).tobytes()
    assert not sequences


def reference_packing(pieces, limits):
    """Return the document IDs in each bin, using the dot-product heuristic in exact arithmetic."""
    capacity = astuple(limits)
    pending = {doc_id: (length, 1, loss) for doc_id, _, length, loss in pieces}
    weights = [
        Fraction(sum(sizes), limit**3)
        for sizes, limit in zip(zip(*pending.values()), capacity)
    ]
    bins = []
    while pending:
        bins.append([])
        remaining = capacity
        while feasible := [
            n for n in pending if all(map(int.__le__, pending[n], remaining))
        ]:
            scores = {
                n: sum(w * d * r for w, d, r in zip(weights, pending[n], remaining))
                for n in feasible
            }
            bins[-1].append(min(feasible, key=lambda n: (-scores[n], pending[n], n)))
            remaining = [
                free - used for free, used in zip(remaining, pending.pop(bins[-1][-1]))
            ]
    return bins


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(128, 4, 64),
        SequenceLimits(64, 16, 64),
        SequenceLimits(256, 2, 64),
    ],
)
def test_packing_matches_reference_dot_product_packer(spark, limits):
    rng = random.Random(2)
    lengths = [rng.randint(1, 64) for _ in range(150)]
    pieces = [
        (n, 0, length, rng.randint(0, length)) for n, length in enumerate(lengths)
    ]
    packed = pack_pieces(
        table(spark, pieces, PIECE_SCHEMA).coalesce(1), limits, pool_size=100
    ).collect()
    sequences = validate_sequences(packed, limits)
    actual = [
        [piece.doc_id for piece in sequences[seq_id]] for seq_id in sorted(sequences)
    ]
    assert actual == reference_packing(pieces[:100], limits) + reference_packing(
        pieces[100:], limits
    )


def test_prompt_heavy_and_answer_heavy_examples_are_paired(spark):
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    pieces = [(n, 0, 50, 45 if n < 20 else 5) for n in range(40)]
    packed_df = pack_pieces(table(spark, pieces, PIECE_SCHEMA).coalesce(1), limits)
    assert len(validate_sequences(packed_df.collect(), limits)) == 20


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    limits = SequenceLimits(tokens=100, segments=5, loss_tokens=100)
    schema = f"{PIECE_SCHEMA}, pool string, offset string"
    pieces_df = table(spark, [(None, 0, 1, 1, "mine", "old")] * 100, schema).coalesce(1)
    packed = pack_pieces(pieces_df, limits, pool_size=10).collect()
    assert len(validate_sequences(packed, limits)) == 20
    assert [row.pool for row in packed] == ["mine"] * 100


def test_prompt_tokens_are_excluded_from_loss(spark, path):
    input_rows = [
        (1, " a a a", " b b"),
        (2, None, " b"),
        (3, " a", None),
        (4, " a", " b b b b b"),
    ]
    examples = table(spark, input_rows, "doc_id bigint, question string, text string")
    pieces_df = encode_and_split_examples(
        examples, path, 1, SequenceLimits(8, 8, 4), prompt="question"
    )
    a, b = Tokenizer.from_file(path).encode(" a b").ids
    actual = rows(pieces_df, "doc_id", "start", "loss_tokens", "ids")
    assert [(*row[:3], np.frombuffer(row[3], ID_TYPE).tolist()) for row in actual] == [
        (1, 0, 3, [a, a, a, b, b, 1]),
        (2, 0, 2, [b, 1]),
        (3, 0, 1, [a, 1]),
        (4, 0, 3, [a, b, b, b]),
        (4, 4, 3, [b, b, 1]),
    ]


def test_rejects_piece_exceeding_limits(spark):
    with pytest.raises(Exception, match="exceeds the limits"):
        pack_pieces(
            table(spark, [(1, 0, 9, 9)], PIECE_SCHEMA), SequenceLimits(tokens=8)
        ).collect()


def test_empty_input(spark, path):
    assert pack_pieces(
        encode_and_split_examples(documents(spark, []), path, 1)
    ).isEmpty()
    assert pack_examples(documents(spark, []), path, 1, 0).isEmpty()
