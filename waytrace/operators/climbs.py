"""Detect climbs in each track, ignoring altimeter noise and small dips.

An elevation profile is reduced to its local extrema. An adjacent pair is removed as noise if it
differs by less than the threshold and lies within the range of its neighbours. Once no such pair
remains, the extrema are the start and end points of climbs. On ties the earlier point ranks
higher, so a climb starts at its last minimum and ends at its first maximum.

Long tracks are split into blocks, each summarised by an *outline* of at most six points. The
outlines determine the state carried into each block, so blocks can be searched independently.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import has_altitude
from waytrace.operators.tracks import ORDER_BY_ID, tracks
from waytrace.primitives.batches import Arrays, get_group_slices, map_groups, take
from waytrace.primitives.sequences import BLOCK_COLUMN, running_count

MIN_GAIN = 30

_CLIMB_SCHEMA = (
    "activity_id bigint, foot_id bigint, top_id bigint, gain bigint, n_points bigint"
)
_ALTITUDE_SENTINEL = 2**61


def find_climbs(points: DataFrame, threshold: int = MIN_GAIN) -> DataFrame:
    """Return ``activity_id, foot_id, top_id, gain, n_points`` for each climb.

    A climb is a maximal segment that gains at least ``threshold``, stays strictly between its start
    and end altitudes, and never drops by ``threshold`` or more. Only points with a known altitude
    are used, ordered by id.
    """
    if threshold < 1:
        raise ValueError("the threshold must be at least 1")
    profiles = tracks(points, ORDER_BY_ID, ["altitude"], has_altitude()).scan(
        position=running_count()
    )
    profile_df = profiles.frame
    detect = partial(_detect_climbs, threshold)
    if not profiles.is_cut:
        return map_groups(
            profile_df, profiles.piece, ORDER_BY_ID, detect, _CLIMB_SCHEMA
        )

    blocks = profiles.cut_groups().frame
    schema = profile_df.schema
    outlines = map_groups(
        blocks,
        profiles.piece,
        ORDER_BY_ID,
        partial(_summarise_blocks, threshold),
        schema,
    )
    carry_over = map_groups(
        outlines,
        profiles.keys,
        ORDER_BY_ID,
        partial(_carry_over_points, threshold),
        schema,
    )
    # Each block that a climb spans emits the climb so far, so merge the partial results with max.
    return (
        map_groups(
            profile_df.unionByName(carry_over),
            profiles.piece,
            ORDER_BY_ID,
            detect,
            _CLIMB_SCHEMA,
        )
        .groupBy("activity_id", "foot_id")
        .agg(*[F.max(name).alias(name) for name in ("top_id", "gain", "n_points")])
    )


def _break_ties(altitudes: np.ndarray) -> np.ndarray:
    return altitudes.astype(np.int64) * len(altitudes) - np.arange(len(altitudes))


def _find_swing_bounds(
    altitudes: np.ndarray,
    threshold: int,
    starts: np.ndarray | None = None,
    sign: int = 1,
) -> np.ndarray:
    """Return the start and end index of each climb, or of each descent if ``sign`` is -1."""
    low_sentinel = len(altitudes)
    high_sentinel = len(altitudes) + 1
    heights = np.append(
        sign * altitudes.astype(np.int64), [-_ALTITUDE_SENTINEL, _ALTITUDE_SENTINEL]
    )
    sort_keys = np.append(
        sign * _break_ties(altitudes), [-_ALTITUDE_SENTINEL, _ALTITUDE_SENTINEL]
    )
    # Pad each track with a high sentinel before and a low one after, so no pair spans two tracks.
    boundaries = (
        np.flatnonzero(starts)[1:] if starts is not None else np.empty(0, np.int64)
    )
    indices = np.insert(
        np.arange(low_sentinel),
        np.repeat(boundaries, 2),
        np.tile([low_sentinel, high_sentinel], len(boundaries)),
    )
    indices = np.concatenate([[high_sentinel], indices, [low_sentinel]])
    is_rising = np.diff(sort_keys[indices]) > 0
    indices = indices[np.concatenate([[True], is_rising[1:] != is_rising[:-1], [True]])]
    while True:
        amplitudes = np.abs(np.diff(sort_keys[indices]))
        is_enclosed = amplitudes[1:-1] < np.minimum(amplitudes[:-2], amplitudes[2:])
        noise = np.flatnonzero(
            is_enclosed & (np.abs(np.diff(heights[indices[1:-1]])) < threshold)
        )
        if not len(noise):
            swings = indices[1:-1].reshape(-1, 2)
            return swings[swings[:, 0] != low_sentinel]
        indices = np.delete(indices, np.concatenate([noise + 1, noise + 2]))


def _detect_climbs(threshold: int, points: Arrays, starts: np.ndarray) -> Arrays:
    start_points, end_points = (
        take(points, indices)
        for indices in _find_swing_bounds(points["altitude"], threshold, starts).T
    )
    return {
        "activity_id": start_points["activity_id"],
        "foot_id": start_points["id"],
        "top_id": end_points["id"],
        "gain": end_points["altitude"].astype(np.int64) - start_points["altitude"],
        "n_points": end_points["position"] - start_points["position"] + 1,
    }


def _summarise_blocks(threshold: int, points: Arrays, starts: np.ndarray) -> Arrays:
    """Return each block's highest and lowest point and its last climb and descent endpoints."""
    indices = []
    for block in get_group_slices(starts):
        altitudes = points["altitude"][block]
        extrema = [
            find_index(_break_ties(altitudes)) for find_index in (np.argmin, np.argmax)
        ]
        last_swings = [
            _find_swing_bounds(altitudes, threshold, sign=sign)[-1:].ravel()
            for sign in (1, -1)
        ]
        indices.append(block.start + np.unique(np.concatenate([extrema, *last_swings])))
    return take(points, np.concatenate(indices))


def _carry_over_points(threshold: int, outlines: Arrays, starts: np.ndarray) -> Arrays:
    """Return the points to carry into each block from the preceding blocks.

    These are the endpoints of the climb in progress, or else the lowest point since the last climb.
    """
    indices, block_ids, carry_over = [], [], []
    block_starts = starts | (np.diff(outlines[BLOCK_COLUMN], prepend=0) != 0)
    for block, next_block in pairwise(get_group_slices(block_starts)):
        if starts[next_block.start]:
            carry_over = []
            continue
        candidates = np.array([*carry_over, *range(block.start, block.stop)])
        altitudes = outlines["altitude"][candidates].astype(np.int64)
        climbs = _find_swing_bounds(altitudes, threshold)
        peak_idx = climbs[-1, 1] if len(climbs) else 0
        min_idx = peak_idx + _break_ties(altitudes[peak_idx:]).argmin()
        is_climbing = (
            len(climbs) and altitudes[peak_idx] - altitudes[min_idx] < threshold
        )
        carry_over = candidates[climbs[-1] if is_climbing else [min_idx]].tolist()
        indices += carry_over
        block_ids += [outlines[BLOCK_COLUMN][next_block.start]] * len(carry_over)
    return {
        **take(outlines, np.array(indices, np.int64)),
        BLOCK_COLUMN: np.array(block_ids, np.int64),
    }
