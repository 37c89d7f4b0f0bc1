"""Find the longest non-decreasing subsequence, in memory or distributed.

Patience sorting computes the length of the longest subsequence ending at each value. It keeps one
*tail* per length, the smallest value seen so far that ends a subsequence of that length, and each
new value replaces the first greater tail. Running it in both directions identifies the values that
belong to some longest subsequence. Taking the first of these at each length gives the earliest one.

There are as many tails as values in the longest subsequence, which for a long input is too many for
one task. The input is therefore split into tiles by position and rank. Each tile holds the tails in
its rank range and passes them to the next position range. A value with no greater tail in its tile
*evicts* the smallest tail in the higher rank ranges. Tiles on the same diagonal are thus
independent, and each is bounded in size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.primitives.batches import Arrays, get_group_slices, map_groups, take
from waytrace.primitives.groups import union_all
from waytrace.primitives.sizing import max_group_rows
from waytrace.sources.scratch import checkpoint

# Row types within a tile. `value` is a rank for _ARRIVAL and _TAIL, and a length otherwise.
_ARRIVAL, _TAIL, _EVICTION, _N_LOWER_TAILS, _RESULT = range(5)


def mark_longest_subsequence(values: np.ndarray) -> np.ndarray:
    """Return a mask of the longest non-decreasing subsequence, choosing the earliest on ties."""
    prefix_len = _compute_subsequence_lengths(values)
    suffix_len = _compute_subsequence_lengths(-values[::-1])[::-1]
    candidates = np.flatnonzero(prefix_len + suffix_len - 1 == prefix_len.max())
    mask = np.zeros(len(values), bool)
    mask[candidates[np.unique(prefix_len[candidates], return_index=True)[1]]] = True
    return mask


def find_longest_subsequences(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` and ``step`` of the rows ``mark_longest_subsequence`` would select.

    Supports groups of any size. ``n`` is the group's row count, ``step`` is the zero-based position
    in input order, and ``rank`` is the zero-based position when sorted by value and then step.
    Takes two passes per block of the largest group.
    """
    mirrored = F.col("mirrored")
    mirror_exprs = {
        name: F.when(mirrored, F.col("n") - 1 - F.col(name)).otherwise(F.col(name))
        for name in ("step", "rank")
    }
    bidirectional = rows.withColumn(
        "mirrored", F.explode(F.lit([False, True]))
    ).withColumns(mirror_exprs)
    return (
        _compute_subsequence_lengths_tiled(bidirectional, [*keys, "mirrored"])
        .groupBy(*keys, mirror_exprs["step"].alias("step"))
        .agg(
            F.sum("value").alias("through"), F.min_by("value", mirrored).alias("up_to")
        )
        .groupBy(*keys, "up_to")
        .agg(F.max_by("step", F.struct("through", -F.col("step"))).alias("step"))
        .drop("up_to")
    )


def _compute_subsequence_lengths(values: np.ndarray) -> np.ndarray:
    tails, lengths = [], []
    for value in values.tolist():
        index = bisect_right(tails, value)
        tails[index : index + 1] = [value]
        lengths.append(index + 1)
    return np.array(lengths)


def _compute_subsequence_lengths_tiled(
    rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each ``step`` with the length of the longest subsequence ending there as ``value``."""
    tile_size = max_group_rows(rows.sparkSession)
    arrivals = checkpoint(
        rows.select(
            *[*keys, "n", "step"],
            F.floor(F.col("step") / tile_size).alias("across"),
            F.floor(F.col("rank") / tile_size).alias("up"),
            F.lit(_ARRIVAL).cast("bigint").alias("role"),
            F.col("rank").alias("value"),
        )
    )
    diagonal = F.col("across") + F.col("up")
    is_result = F.col("role") == _RESULT
    carryover, results = arrivals.limit(0), []
    for diagonal_index in range((arrivals.agg(F.max(diagonal)).first()[0] or 0) + 1):
        events = arrivals.where(diagonal == diagonal_index).union(carryover)
        tile_keys = [*keys, "across", "up"]
        order = ["step", "value"]
        output = checkpoint(
            map_groups(events, tile_keys, order, _patience_sort_kernel, arrivals.schema)
        )
        results.append(output.where(is_result))
        carryover = output.where(
            ~is_result & (F.greatest("across", "up") * tile_size < F.col("n"))
        )
    return union_all(results)


def _patience_sort_kernel(rows: Arrays, starts: np.ndarray) -> Arrays:
    events = np.column_stack([rows[name] for name in ("role", "step", "value")])
    outputs = [
        np.array(list(_patience_sort_tile(events[tile].tolist())))
        for tile in get_group_slices(starts)
    ]
    tiles = take(rows, np.repeat(np.flatnonzero(starts), list(map(len, outputs))))
    roles, steps, values = np.concatenate(outputs).T
    tiles["across"] += (roles == _TAIL) | (roles == _N_LOWER_TAILS)
    tiles["up"] += roles == _EVICTION
    return {**tiles, "role": roles, "step": steps, "value": values}


def _patience_sort_tile(events: list[list[int]]) -> Iterator[tuple[int, int, int]]:
    """Run patience sorting on one tile. Carried-over state has step -1, so it sorts first."""
    tails, n_evicted, n_lower = [], 0, 0
    for role, step, value in events:
        if role == _TAIL:
            tails.append(value)
        elif role == _ARRIVAL:
            index = bisect_right(tails, value, n_evicted)
            length = n_lower + index - n_evicted + 1
            yield _RESULT, step, length
            if index == len(tails):
                yield _EVICTION, step, length
            tails[index : index + 1] = [value]
        else:
            n_lower = value
            if role == _EVICTION and n_evicted < len(tails):
                n_evicted += 1
            elif role == _EVICTION:
                yield role, step, value
    yield _N_LOWER_TAILS, -1, n_lower
    yield from ((_TAIL, -1, rank) for rank in tails[n_evicted:])
