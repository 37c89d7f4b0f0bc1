"""Cover tree for top-k integer inner product search within a score range.

An extra coordinate gives all vectors the same norm without changing their inner products with a
query (Bachrach et al., 2014). On that sphere the inner product depends only on the angle, so a
node's centre and covering radius give upper and lower bounds for all scores in its subtree.

The usual cover tree invariants hold (Beygelzimer et al., 2006): child centres include the parent's
centre, are separated by more than their level's radius, and cover its vectors within that radius.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np

from waytrace.llm.arrays import lengths_to_offsets, run_starts

# If squared norms are below this, all inner products lie strictly within (-MAX_SCORE, MAX_SCORE).
MAX_SCORE = 2**62

# Ratio of each level's radius to that of its parent level.
_RADIUS_DECAY = 1 / 1.3
# Smaller clusters are cheaper to score than to bound, so they are stored as leaves of the parent.
_MIN_NODE_SIZE = 16
# Exceeds the rounding error of an angle, so bounds stay conservative.
_TOLERANCE = 1e-6
_CENTRES_PER_STEP = 64
_LEAVES_PER_STEP = 512

PairFilter = Callable[[np.ndarray, slice], np.ndarray]


@dataclass(frozen=True)
class CoverTree:
    """Array-backed tree rooted at node 0. Node ``i`` has children ``children[i]:children[i + 1]``.

    ``leaves`` likewise holds each node's offsets into ``vectors`` and ``ids``, sorted by id within
    a node. ``centres`` are unit vectors with the extra coordinate dropped; ``radii`` are angles.
    """

    vectors: np.ndarray
    ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    children: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True)
class Matches:
    """Top-k results, one row per query, best first. Unfilled entries score ``-MAX_SCORE``."""

    scores: np.ndarray
    ids: np.ndarray


def build_tree(vectors: np.ndarray, ids: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a tree from one or more integer vectors; return it and its row permutation."""
    sq_norms = np.square(vectors, dtype=float).sum(axis=1)
    max_sq_norm = max(sq_norms.max(), 1.0)
    points = np.column_stack([vectors, np.sqrt(max_sq_norm - sq_norms)]) / np.sqrt(
        max_sq_norm
    )

    # Each node lists its point indices, centre first. Children are appended during iteration (BFS).
    nodes = [np.arange(len(points))]
    radii = []
    leaves = []
    n_children = []
    for members in nodes:
        node_points = points[members]
        radii.append(np.arccos(np.clip((node_points @ node_points[0]).min(), -1, 1)))
        if len(members) < 2 * _MIN_NODE_SIZE or radii[-1] < _TOLERANCE:
            leaves.append(members)
            n_children.append(0)
            continue
        nearest = _assign_centres(node_points, np.cos(radii[-1] * _RADIUS_DECAY))
        is_node = np.bincount(nearest) >= _MIN_NODE_SIZE
        leaves.append(members[~is_node[nearest]])
        n_children.append(is_node.sum())
        for centre in np.flatnonzero(is_node):
            covered = np.flatnonzero(nearest == centre)
            nodes.append(members[np.append(centre, covered[covered != centre])])

    order = np.concatenate([rows[np.argsort(ids[rows])] for rows in leaves])
    tree = CoverTree(
        vectors[order],
        ids[order],
        points[[members[0] for members in nodes], :-1],
        np.array(radii),
        lengths_to_offsets(np.array(n_children)) + 1,
        lengths_to_offsets(np.array([len(rows) for rows in leaves])),
    )
    return tree, order


def _assign_centres(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily select uncovered points as centres and return each point's nearest centre."""
    best_cosines = np.full(len(points), -np.inf)
    nearest = np.zeros(len(points), np.intp)
    while len(
        uncovered := np.flatnonzero(best_cosines < min_cosine)[:_CENTRES_PER_STEP]
    ):
        conflicts = np.triu(points[uncovered] @ points[uncovered].T >= min_cosine, 1)
        selected = np.ones(len(uncovered), bool)
        for i in np.flatnonzero(conflicts.any(axis=1)):
            if selected[i]:
                selected &= ~conflicts[i]
        cosines = points @ points[uncovered[selected]].T
        best = cosines.argmax(axis=1)
        cosines = cosines[np.arange(len(points)), best]
        closer = cosines > best_cosines
        best_cosines[closer], nearest[closer] = (
            cosines[closer],
            uncovered[selected][best[closer]],
        )
    return nearest


def search_tree(
    tree: CoverTree,
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    k: int,
    pair_filter: PairFilter,
) -> Matches:
    """Return each query's top ``k`` inner products in ``[low, high]``, breaking ties by lowest id.

    ``pair_filter(query_idx, leaves)`` returns a mask of eligible pairs. The search is best-first,
    expands more nodes per query as it proceeds, and batches the queries that visit the same node.
    A node is pruned if its bounds fall outside the range or below the current k-th best score.
    """
    vectors = tree.vectors.astype(float)
    float_queries = queries.astype(float)
    query_norms = np.maximum(np.linalg.norm(float_queries, axis=1), 1.0)
    max_scores = query_norms * max(np.linalg.norm(vectors, axis=1).max(), 1.0)
    # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
    left, right = (
        (float_queries, vectors)
        if max_scores.max() < 2**52
        else (queries, tree.vectors)
    )
    matches = Matches(
        np.full((len(queries), k), -MAX_SCORE), np.zeros((len(queries), k), np.int64)
    )

    def get_threshold(query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(low[query_idx], matches.scores[query_idx, -1])

    def prune_nodes(
        query_idx: np.ndarray, first: int, last: int
    ) -> tuple[np.ndarray, ...]:
        cosines = (
            float_queries[query_idx]
            @ tree.centres[first:last].T
            / query_norms[query_idx, None]
        )
        angles = np.arccos(np.clip(cosines, -1, 1))
        radii = tree.radii[first:last]
        upper = max_scores[query_idx, None] * (
            np.cos(np.maximum(angles - radii, 0)) + _TOLERANCE
        )
        lower = max_scores[query_idx, None] * (
            np.cos(np.minimum(angles + radii, np.pi)) - _TOLERANCE
        )
        rows, nodes = np.nonzero(
            (upper >= get_threshold(query_idx)[:, None])
            & (lower <= high[query_idx, None])
        )
        return query_idx[rows], nodes + first, upper[rows, nodes]

    def score_leaves(query_idx: np.ndarray, first: int, last: int) -> None:
        for start in range(first, last, _LEAVES_PER_STEP):
            leaves = slice(start, min(start + _LEAVES_PER_STEP, last))
            scores = (left[query_idx] @ right[leaves].T).astype(np.int64, copy=False)
            eligible = (scores >= get_threshold(query_idx)[:, None]) & (
                scores <= high[query_idx, None]
            )
            eligible &= pair_filter(query_idx, leaves)
            rows = np.flatnonzero(eligible.any(axis=1))
            scores = np.where(eligible[rows], scores[rows], -MAX_SCORE)
            _merge(matches, query_idx[rows], scores, tree.ids[leaves])

    frontier = prune_nodes(np.flatnonzero(low <= high), 0, 1)
    for step in count():
        query_idx, nodes, upper = frontier
        active = np.flatnonzero(upper >= get_threshold(query_idx))
        if not len(active):
            return matches
        active = active[np.lexsort((-upper[active], query_idx[active]))]
        positions = np.arange(len(active))
        ranks = positions - np.maximum.accumulate(
            positions * run_starts(query_idx[active])
        )
        should_expand = ranks < min(2 ** (step // 2), len(tree.radii))
        parts = [[column[active[~should_expand]] for column in frontier]]
        to_expand = active[should_expand][np.argsort(nodes[active[should_expand]])]
        for group in np.split(
            to_expand, np.flatnonzero(run_starts(nodes[to_expand]))[1:]
        ):
            node = nodes[group[0]]
            score_leaves(query_idx[group], *tree.leaves[node : node + 2])
            parts.append(prune_nodes(query_idx[group], *tree.children[node : node + 2]))
        frontier = [np.concatenate(column) for column in zip(*parts)]


def _merge(
    matches: Matches, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> None:
    """Merge ``scores`` (one column per id) into the given top-k rows of ``matches``, in place."""
    k = matches.scores.shape[1]
    row_idx = np.arange(len(rows))
    all_scores = [matches.scores[rows]]
    all_ids = [matches.ids[rows]]
    for _ in range(min(k, len(ids))):
        best = scores.argmax(axis=1)
        all_scores.append(scores[row_idx, best])
        all_ids.append(ids[best])
        scores[row_idx, best] = -MAX_SCORE
    all_scores = np.column_stack(all_scores)
    all_ids = np.column_stack(all_ids)
    order = np.lexsort((all_ids, -all_scores))[:, :k]
    matches.scores[rows] = np.take_along_axis(all_scores, order, axis=1)
    matches.ids[rows] = np.take_along_axis(all_ids, order, axis=1)
