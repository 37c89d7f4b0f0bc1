"""Count tokens under a unigram model using Viterbi decoding over a trie of pre-tokens.

A unigram tokenizer segments a word into the pieces with the highest total log-probability. The best
score of a prefix does not depend on what follows it, so words with a common prefix can share it.
Each task builds a trie of a batch's distinct pre-tokens, computes one forward score per node, and
reads every pre-token's count from its terminal node. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waytrace.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from waytrace.llm.frames import doc_id, text_or_empty
from waytrace.llm.tasks import MIB, Columns, map_texts, cache_per_worker
from waytrace.llm.texts import pre_tokenize, utf8_bytes

# Prefixes are rarely shared beyond this depth, so each branch is scored separately.
SHARED_DEPTH = 1024

_CODE_POINTS = 0x110000
# A path's cost is packed into one integer: its negated score in millionths in the high bits and its
# token count in the low 13 bits. This keeps sums exact and breaks ties in favor of fewer tokens.
_SCORE_SCALE, _COUNT_BITS = 10**6, 13
_FALLBACK_PENALTY = 10.0
# 13 bits are enough up to SHARED_DEPTH, but a branch of arbitrary length needs more.
_WIDE_COUNT_BITS = 40


def read_unigram_pieces(path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their natural log-probabilities.

    A unigram model stores these directly. A BPE model only ranks its pieces, so probabilities are
    estimated from the ranks with Zipf's law; token counts then only approximate those of BPE.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i).replace(
            "\N{LOWER ONE EIGHTH BLOCK}", " "
        ): model.get_score(i)
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -math.log(rank * normalizer) for rank, piece in enumerate(scores, 1)}


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id, n_pre_tokens, n_tokens, log_prob`` for each row's most likely segmentation.

    As in SentencePiece, a text gets a leading space, a pre-token is a word with its leading
    whitespace, and a character not in ``pieces`` falls back to one low-probability token per UTF-8
    byte. Ties go to the segmentation with fewer tokens. A null or empty text has no tokens, and
    results are exact for texts and words of any length. Each row is counted independently, even if
    its id is null or duplicated. Other columns are ignored.
    """
    pieces = dict(pieces)
    get_vocabulary = cache_per_worker(docs.sparkSession, lambda: _Vocabulary(pieces))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        pre_tokens, texts = pre_tokenize(utf8_bytes(batch["text"]))
        scores, counts = _score_terminal_nodes(
            _to_code_points(pre_tokens), get_vocabulary()
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return RaggedArray(values[texts.values], texts.offsets).sums()

        return {
            "doc_id": batch["doc_id"],
            "n_pre_tokens": sum_per_text(np.ones_like(counts)),
            "n_tokens": sum_per_text(counts),
            "log_prob": -sum_per_text(scores) / _SCORE_SCALE,
        }

    prefixed_text = (
        F.when(text_or_empty() != "", F.concat(F.lit(" "), text_or_empty()))
        .otherwise("")
        .alias("text")
    )
    schema = "doc_id bigint, n_pre_tokens bigint, n_tokens bigint, log_prob double"
    return map_texts(docs.select(doc_id(), prefixed_text), count_batch, schema, 8 * MIB)


class _Vocabulary:
    """A finite automaton over the pieces. Each state is a piece prefix; 0 is the empty prefix."""

    def __init__(self, pieces: dict[str, float]):
        def pack_cost(score: float) -> int:
            return (round(-score * _SCORE_SCALE) << _COUNT_BITS) + 1

        prefixes = sorted(
            {piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        transitions = [
            states[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1]) for prefix in prefixes
        ]
        self._moves = pd.Index(transitions, dtype=np.int64)
        self.piece_costs = np.array(
            [pack_cost(pieces[s]) if s in pieces else 0 for s in states]
        )
        self.byte_cost = pack_cost(
            min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        )

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Advance each state by one character, returning 0 where there is no transition."""
        return self._moves.get_indexer(states * _CODE_POINTS + chars) + 1

    def follow(
        self, chars: np.ndarray, states: np.ndarray, start_costs: np.ndarray
    ) -> tuple[int, int]:
        """Return a branch's best score and token count, given the partial matches at its start."""

        def widen_cost(cost: int) -> int:
            score, count = divmod(int(cost), 2**_COUNT_BITS)
            return (score << _WIDE_COUNT_BITS) + count

        matches = dict(zip(states.tolist(), map(widen_cost, start_costs)))
        for char in chars.tolist():
            best_cost = matches[0] + len(chr(char).encode()) * widen_cost(
                self.byte_cost
            )
            matches = {
                self._next.get(s * _CODE_POINTS + char, 0): cost
                for s, cost in matches.items()
            }
            for state, cost in matches.items():
                if self.piece_costs[state]:
                    best_cost = min(
                        best_cost, cost + widen_cost(self.piece_costs[state])
                    )
            matches[0] = best_cost
        return divmod(matches[0], 2**_WIDE_COUNT_BITS)

    @cached_property
    def _next(self) -> dict[int, int]:
        return {transition: state for state, transition in enumerate(self._moves, 1)}


def _to_code_points(words: pa.Array) -> RaggedArray:
    encoded = utf8_bytes(words)
    chars = np.frombuffer(encoded.values.tobytes().decode().encode("utf-32-le"), "<u4")
    return RaggedArray(
        chars, lengths_to_offsets((encoded.values & 0xC0) != 0x80)[encoded.offsets]
    )


def _score_terminal_nodes(
    pre_tokens: RaggedArray, vocabulary: _Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie level by level and return each terminal node's best score and token count.

    Each node passes its *partial matches* to its children: pieces that start at the node or an
    ancestor and may still be completed. Each match is stored as its vocabulary state and the
    forward cost of its start node.
    """
    terminal_costs = np.zeros(len(pre_tokens), np.int64)
    lengths = pre_tokens.lengths
    active = np.arange(len(pre_tokens))
    nodes = np.zeros(len(pre_tokens), np.int64)
    forward_costs, states, start_costs = np.zeros((3, 1), np.int64)
    match_offsets = np.arange(2)
    for depth in range(min(lengths.max(initial=0), SHARED_DEPTH)):
        edges = (
            nodes * _CODE_POINTS + pre_tokens.values[pre_tokens.offsets[active] + depth]
        )
        nodes, edges = pd.factorize(edges)
        parents, chars = np.divmod(edges, _CODE_POINTS)

        n_matches = np.diff(match_offsets)[parents]
        parent_matches = concat_ranges(match_offsets[parents], n_matches)
        children = np.repeat(np.arange(len(edges)), n_matches)
        states = vocabulary.step(states[parent_matches], chars[children])
        valid = np.flatnonzero(states)
        states = states[valid]
        start_costs = start_costs[parent_matches[valid]]
        children = children[valid]

        n_bytes = 1 + np.searchsorted((0x80, 0x800, 0x10000), chars, "right")
        forward_costs = forward_costs[parents] + n_bytes * vocabulary.byte_cost
        piece_costs = vocabulary.piece_costs[states]
        complete = np.flatnonzero(piece_costs)
        np.minimum.at(
            forward_costs,
            children[complete],
            start_costs[complete] + piece_costs[complete],
        )

        n_matches = np.bincount(children, minlength=len(edges))
        group_starts = lengths_to_offsets(n_matches)[:-1]
        states = np.insert(states, group_starts, 0)
        start_costs = np.insert(start_costs, group_starts, forward_costs)
        match_offsets = lengths_to_offsets(n_matches + 1)

        is_terminal = lengths[active] == depth + 1
        terminal_costs[active[is_terminal]] = forward_costs[nodes[is_terminal]]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]

    scores, counts = np.divmod(terminal_costs, 2**_COUNT_BITS)
    for index, node in zip(active, nodes):
        node_matches = slice(*match_offsets[node : node + 2])
        branch = pre_tokens[index][SHARED_DEPTH:]
        scores[index], counts[index] = vocabulary.follow(
            branch, states[node_matches], start_costs[node_matches]
        )
    return scores, counts
