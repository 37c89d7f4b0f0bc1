"""Image operations on a single raster tile, used by line extraction kernels.

Each operation reads a bounded radius around a pixel. Padding a tile by the sum of these radii
therefore gives exactly the same result as processing one global raster.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The 8-connected neighbours in circular order, starting from an edge-adjacent one.
_NEIGHBOUR_OFFSETS = [
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
    (0, -1),
    (1, -1),
]


def neighbours(image: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Return the given pixels' neighbour values as eight rows in circular order. Radius: 1 pixel."""
    padded = np.pad(image, 1)
    return np.array([padded[xs + 1 + dx, ys + 1 + dy] for dx, dy in _NEIGHBOUR_OFFSETS])


def detect_ridges(
    counts: np.ndarray, margin: int, ratio: float, radius: int
) -> np.ndarray:
    """Mark pixels at least ``margin`` above ``ratio`` times the local median within ``radius``."""
    xs, ys = np.nonzero(counts >= margin)
    window_size = 2 * radius + 1
    windows = sliding_window_view(np.pad(counts, radius), (window_size, window_size))[
        xs, ys
    ]
    background = np.median(windows.reshape(len(xs), window_size * window_size), axis=1)
    is_ridge = np.zeros(counts.shape, dtype=bool)
    is_ridge[xs, ys] = counts[xs, ys] >= margin + ratio * background
    return is_ridge


def closed(mask: np.ndarray) -> np.ndarray:
    """Apply morphological closing to fill holes and gaps of up to two pixels. Radius: 2 pixels."""
    return ~_dilate(~_dilate(mask))


def skeletonize(mask: np.ndarray, passes: int) -> np.ndarray:
    """Thin shapes to lines, preserving connectivity and endpoints. Radius: ``4 * passes`` pixels.

    Uses Rosenfeld's parallel thinning: for one direction at a time, remove the border pixels whose
    neighbours stay connected without them, unless they are line endpoints.
    """
    mask = mask.copy()
    for direction in [0, 4, 2, 6] * passes:
        xs, ys = np.nonzero(mask)
        adjacent = neighbours(mask, xs, ys)
        is_empty = ~adjacent
        connectivity = (
            is_empty[::2] & ~(is_empty[1::2] & np.roll(is_empty[::2], -1, axis=0))
        ).sum(axis=0)
        mask[xs, ys] = ~(
            is_empty[direction] & (connectivity == 1) & (adjacent.sum(axis=0) > 1)
        )
    return mask


def prune_spurs(skeleton: np.ndarray, length: int) -> np.ndarray:
    """Trim every line end to remove spurs and isolated pixels. Radius: ``length`` pixels."""
    skeleton = skeleton.copy()
    for _ in range(length):
        xs, ys = np.nonzero(skeleton)
        skeleton[xs, ys] = neighbours(skeleton, xs, ys).sum(axis=0) > 1
    return skeleton


def _dilate(mask: np.ndarray) -> np.ndarray:
    padded = np.pad(mask, 1)
    dilated_rows = padded[:-2] | padded[1:-1] | padded[2:]
    return dilated_rows[:, :-2] | dilated_rows[:, 1:-1] | dilated_rows[:, 2:]
