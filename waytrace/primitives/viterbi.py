"""Viterbi decoding of the most likely state path for sequences of any length.

Scores are integers, so their sums do not depend on the order of addition. A long sequence can
therefore be split into blocks without changing its path: each block is reduced to a *transfer
matrix* of the best score for every (first state, last state) pair, the matrices are chained to find
the block boundary states, and each block is then decoded with its boundary states fixed.
"""

from __future__ import annotations

import numpy as np

from waytrace.primitives.batches import mark_group_ends

_SCORE_SCALE = 2**30
_IMPOSSIBLE_SCORE = -(2**60)


def whole(log_probabilities: np.ndarray) -> np.ndarray:
    return np.rint(log_probabilities * _SCORE_SCALE).astype(np.int64)


def break_ties(scores: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
    """Add deterministic noise (about 0.00003) per row and state to make the best path unique."""
    return scores + (row_hashes[:, None] * (2 * np.arange(scores.shape[1]) + 1) >> 48)


def constrain_states(
    scores: np.ndarray, row_indices: np.ndarray, states: np.ndarray
) -> None:
    """Mask ``scores`` in place so that the given rows allow only the given states."""
    allowed_scores = scores[row_indices, states]
    scores[row_indices] = _IMPOSSIBLE_SCORE
    scores[row_indices, states] = allowed_scores


def decode_states(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return each row's state on the most likely path, vectorized across the batch's sequences."""
    is_end = mark_group_ends(is_start)
    indices = np.flatnonzero(is_start)
    while (indices := indices[~is_end[indices]] + 1).size:
        scores[indices] += (scores[indices - 1, :, None] + transitions).max(axis=1)

    states = np.zeros(len(scores), dtype=np.int64)
    indices = np.flatnonzero(is_end)
    states[indices] = scores[indices].argmax(axis=1)
    while (indices := indices[~is_start[indices]] - 1).size:
        states[indices] = (scores[indices] + transitions.T[states[indices + 1]]).argmax(
            axis=1
        )
    return states


def transfer(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a block's transfer matrix: the best score for each (first state, last state) pair."""
    best_scores = np.where(
        np.eye(len(transitions), dtype=bool), scores[0], _IMPOSSIBLE_SCORE
    )
    for row_scores in scores[1:]:
        best_scores = (best_scores[:, :, None] + transitions).max(axis=1) + row_scores
    return best_scores


def decode_block_boundaries(
    transfer_matrices: np.ndarray, prior: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the first and last state of each block on the best path through one sequence."""
    cumulative_scores, entry_scores = [], prior
    for matrix in transfer_matrices:
        cumulative_scores.append(entry_scores[:, None] + matrix)
        entry_scores = (cumulative_scores[-1].max(axis=0)[:, None] + transitions).max(
            axis=0
        )
        entry_scores -= entry_scores.max()
    boundary_states, exit_scores = [], 0
    for scores in reversed(cumulative_scores):
        boundary_states.append(
            np.unravel_index((scores + exit_scores).argmax(), scores.shape)
        )
        exit_scores = transitions[:, boundary_states[-1][0]]
    return np.array(boundary_states[::-1])
