"""Kalman filtering of tracks, implemented as a prefix product of matrices.

The filter state is the vector ``(variance, 1, latitude, longitude)`` in homogeneous coordinates,
i.e. up to a positive scale factor. Each update is then linear, so the state at a point is the
product of all update matrices up to that point. Because matrix multiplication is associative,
NumPy can process all tracks in a batch at once, and a track too long for one task can be filtered
block by block with the same result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.functions.times import seconds_between
from waytrace.operators.tracks import (
    ORDER_BY_TIME,
    POSITION_COLUMNS,
    build_usable_tracks,
)
from waytrace.primitives.batches import Arrays, mark_group_ends, map_groups
from waytrace.primitives.sequences import BLOCK_COLUMN, Sequences
from waytrace.primitives.sizing import broadcast_if_small
from waytrace.sources.scratch import checkpoint

_FACTOR_INDEX = 1
_ENTRY_STATE_COLUMNS = [
    "entry_variance",
    "entry_factor",
    "entry_latitude",
    "entry_longitude",
]
_DEFAULT_ENTRY_STATE = dict(zip(_ENTRY_STATE_COLUMNS, [0.0, 1.0, 0.0, 0.0]))
_MATRIX_COLUMNS = [f"m{index}" for index in range(16)]


def smooth(
    points: DataFrame, noise: float = 100.0, drift_per_second: float = 9.0
) -> DataFrame:
    """Return ``id, activity_id`` and the Kalman-filtered position of every valid point.

    ``noise`` is the measurement variance of a GPS fix, and ``drift_per_second`` is the process
    noise variance per second. The filter resets where a track crosses the antimeridian.
    """
    longitude_delta = F.abs(F.col("longitude") - F.col("previous.longitude"))
    drift = drift_per_second * seconds_between("previous.date_time", "date_time")
    sequences = (
        build_usable_tracks(points, ORDER_BY_TIME)
        .with_previous("date_time", "longitude")
        .with_columns(
            fresh=F.isnull("previous") | (longitude_delta > 180),
            drift=F.zeroifnull(drift),
        )
    )
    df = sequences.frame.drop("previous")
    if sequences.is_cut:
        entry_states = broadcast_if_small(
            _entry_states(sequences.cut_groups(), noise), sequences.n_blocks
        )
        df = df.join(entry_states, sequences.piece, "left").fillna(_DEFAULT_ENTRY_STATE)
    schema = "id bigint, activity_id bigint, latitude double, longitude double"
    return map_groups(
        df, sequences.piece, ORDER_BY_TIME, partial(_estimate_positions, noise), schema
    )


def _entry_states(sequences: Sequences, noise: float) -> DataFrame:
    """Compute the filter state at the start of each block."""

    def build_schema(names: list[str]) -> str:
        return ", ".join(
            [
                "activity_id bigint",
                f"{BLOCK_COLUMN} bigint",
                *[f"{n} double" for n in names],
            ]
        )

    df = sequences.frame.drop("previous")
    kernel = partial(_block_products, noise)
    blocks = map_groups(
        df, sequences.piece, ORDER_BY_TIME, kernel, build_schema(_MATRIX_COLUMNS)
    )
    return checkpoint(
        map_groups(
            blocks,
            ["activity_id"],
            [BLOCK_COLUMN],
            _propagate_block_states,
            build_schema(_ENTRY_STATE_COLUMNS),
        )
    )


def _estimate_positions(noise: float, points: Arrays, starts: np.ndarray) -> Arrays:
    products = _prefix_products(_build_update_matrices(points, noise), starts)
    if _ENTRY_STATE_COLUMNS[0] in points:
        states = np.einsum(
            "nij,jn->ni",
            products,
            np.array([points[name] for name in _ENTRY_STATE_COLUMNS]),
        )
    else:
        states = products[:, :, _FACTOR_INDEX]
    positions = dict(zip(POSITION_COLUMNS, states[:, 2:].T / states[:, _FACTOR_INDEX]))
    return {"id": points["id"], "activity_id": points["activity_id"], **positions}


def _block_products(noise: float, points: Arrays, starts: np.ndarray) -> Arrays:
    ends = mark_group_ends(starts)
    products = _prefix_products(_build_update_matrices(points, noise), starts)[ends]
    keys = {name: points[name][ends] for name in ("activity_id", BLOCK_COLUMN)}
    return {**keys, **dict(zip(_MATRIX_COLUMNS, products.reshape(-1, 16).T))}


def _propagate_block_states(blocks: Arrays, starts: np.ndarray) -> Arrays:
    matrices = np.stack([blocks[name] for name in _MATRIX_COLUMNS], axis=1).reshape(
        -1, 4, 4
    )
    entry_states = np.roll(
        _prefix_products(matrices, starts)[:, :, _FACTOR_INDEX], 1, axis=0
    )
    entry_states[starts] = list(_DEFAULT_ENTRY_STATE.values())
    keys = {name: blocks[name] for name in ("activity_id", BLOCK_COLUMN)}
    return {**keys, **dict(zip(_ENTRY_STATE_COLUMNS, entry_states.T))}


def _build_update_matrices(points: Arrays, noise: float) -> np.ndarray:
    """Build the Kalman update matrix for each point.

    With ``r = (variance + drift) / noise`` the new state is ``noise * r``, ``1 + r`` and
    ``estimate + r * measurement``. A reset is the limit as ``r`` tends to infinity.
    """
    is_reset = points["fresh"]
    ones = np.ones(len(is_reset))
    measurements = np.stack(
        [noise * ones, ones, points["latitude"], points["longitude"]], axis=1
    )
    updates = np.zeros((len(is_reset), 4, 4))
    updates[~is_reset] = np.diag([0.0, 1.0, 1.0, 1.0])
    updates[:, :, 0] += measurements * np.where(is_reset, 0.0, 1 / noise)[:, None]
    updates[:, :, _FACTOR_INDEX] += (
        measurements * np.where(is_reset, 1.0, points["drift"] / noise)[:, None]
    )
    return updates


def _prefix_products(matrices: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute the cumulative matrix product within each group, in place.

    Uses a segmented prefix scan: multiply adjacent pairs, scan the pairs recursively, then fill in
    the remaining rows. This costs two vectorised products per row.
    """
    if len(matrices) > 1:
        pairs = _compose_updates(matrices[1::2], matrices[:-1:2], starts[1::2])
        matrices[1::2] = _prefix_products(pairs, starts[1::2] | starts[:-1:2])
        matrices[2::2] = _compose_updates(
            matrices[2::2], matrices[1:-1:2], starts[2::2]
        )
    return matrices


def _compose_updates(
    later: np.ndarray, earlier: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    products = later @ earlier
    products[is_group_start] = later[is_group_start]
    return products / products[:, _FACTOR_INDEX, _FACTOR_INDEX, None, None]
