"""Viterbi decoding of minimum-cost paths through sequences where each row has its own states.

Each row has ``n_states`` and ``costs``, the flattened matrix of transition costs from the previous
row's states, grouped by destination state. The first row transitions from a single initial state.

Each block of a long sequence is reduced to one such row, holding the minimum costs from the states
preceding the block to the states of its last row. Decoding this reduced sequence fixes the states
at the block boundaries, and each block is then decoded with those endpoints. The result is
globally optimal for sequences of any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.primitives.batches import (
    Arrays,
    get_group_start_indices,
    mark_group_ends,
    get_group_slices,
    map_groups,
    build_output_schema,
    take,
)
from waytrace.primitives.sequences import BLOCK_COLUMN, Sequences
from waytrace.primitives.sizing import prepare_lookup_table

# Start from the single initial state and allow any final state.
_UNCONSTRAINED_ENDPOINTS = {"entry": 0, "exit": -1}


def find_min_cost_states(
    sequences: Sequences,
    passthrough_cols: Sequence[str] = (),
    by_state: Sequence[str] = (),
    by_cost: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Return each row's key, order and passthrough columns with its ``state`` on the optimal path.

    States are 0-based. The ``by_state`` array columns have one element per state, and the
    ``by_cost`` columns one per transition. Each array is replaced by its element on the path.
    ``n_rows`` is used to size the partitions.
    """
    keys = sequences.keys
    partition_cols = sequences.piece
    order = sequences.order
    df = sequences.frame.select(
        *partition_cols,
        *order,
        "n_states",
        "costs",
        *passthrough_cols,
        *by_state,
        *by_cost,
    )
    default_endpoints = {
        name: F.lit(state) for name, state in _UNCONSTRAINED_ENDPOINTS.items()
    }
    if sequences.is_cut:
        cost_schema = build_output_schema(
            df, partition_cols, "n_states bigint, costs array<double>"
        )
        blocks = map_groups(
            df.where(F.col(BLOCK_COLUMN) > 0),
            partition_cols,
            order,
            _reduce_block_costs,
            cost_schema,
        )
        state_schema = build_output_schema(df, partition_cols, "state bigint")
        blocks = map_groups(
            blocks.withColumns(default_endpoints),
            keys,
            [BLOCK_COLUMN],
            _solve_min_cost_paths,
            state_schema,
        )
        entry_state = F.lag("state").over(
            Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
        )
        endpoints = blocks.select(
            *partition_cols, entry_state.alias("entry"), F.col("state").alias("exit")
        )
        df = df.join(prepare_lookup_table(endpoints), partition_cols, "left").fillna(
            _UNCONSTRAINED_ENDPOINTS
        )
    else:
        df = df.withColumns(default_endpoints)
    schema = build_output_schema(df, [*keys, *order, *passthrough_cols], "state bigint")
    for name in (*by_state, *by_cost):
        schema.add(name, df.schema[name].dataType.elementType)
    solve = partial(_solve_min_cost_paths, by_state=by_state, by_cost=by_cost)
    return map_groups(df, partition_cols, order, solve, schema, n_rows)


class _Trellis:
    """A batch of sequences as one graph, with a node per state and an arc per transition."""

    def __init__(self, rows: Arrays, starts: np.ndarray):
        n_states = rows["n_states"].astype(np.int64)
        n_arcs = np.repeat(
            np.fromiter(map(len, rows["costs"]), np.int64) // n_states, n_states
        )
        self.first_nodes = np.cumsum(n_states) - n_states
        self.first_arcs = np.cumsum(n_arcs) - n_arcs
        self.node_rows = np.repeat(np.arange(len(starts)), n_states)
        self.heads = np.repeat(np.arange(len(n_arcs)), n_arcs)
        self.arc_rows = self.node_rows[self.heads]
        self.from_states = np.arange(len(self.heads)) - self.first_arcs[self.heads]
        self.tails = self.first_nodes[self.arc_rows - 1] + self.from_states
        self.costs = np.concatenate(rows["costs"])
        depths = (np.arange(len(starts)) - get_group_start_indices(starts))[
            self.arc_rows
        ]
        self._layers = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )

    def totals(self, entry_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning the minimum cost to each node and to each arc's tail.

        ``entry_states`` has one row per input row and one column per entry state to evaluate.
        """
        min_costs = np.full((len(self.node_rows), entry_states.shape[1]), np.inf)
        tail_costs = np.empty(len(self.heads))
        for depth, arcs in enumerate(self._layers):
            if depth:
                prefix_costs = min_costs[self.tails[arcs]]
            else:
                is_entry_arc = (
                    self.from_states[arcs, None] == entry_states[self.arc_rows[arcs]]
                )
                prefix_costs = np.where(is_entry_arc, 0, np.inf)
            tail_costs[arcs] = prefix_costs[:, 0]
            np.minimum.at(
                min_costs, self.heads[arcs], prefix_costs + self.costs[arcs, None]
            )
        return min_costs, tail_costs


def _reduce_block_costs(rows: Arrays, starts: np.ndarray) -> Arrays:
    costs = []
    for block in get_group_slices(starts):
        block_rows = take(rows, block)
        n_rows = block.stop - block.start
        entry_states = np.arange(
            len(block_rows["costs"][0]) // block_rows["n_states"][0]
        )
        min_costs, _ = _Trellis(block_rows, starts[block]).totals(
            np.tile(entry_states, (n_rows, 1))
        )
        costs.append(min_costs[-block_rows["n_states"][-1] :].flatten())
    return {**take(rows, mark_group_ends(starts)), "costs": costs}


def _solve_min_cost_paths(
    rows: Arrays,
    starts: np.ndarray,
    by_state: Sequence[str] = (),
    by_cost: Sequence[str] = (),
) -> Arrays:
    trellis = _Trellis(rows, starts)
    min_costs, tail_costs = trellis.totals(rows["entry"][:, None])
    best_arcs = np.lexsort((tail_costs + trellis.costs, trellis.heads))[
        trellis.first_arcs
    ]
    best_nodes = np.lexsort((min_costs[:, 0], trellis.node_rows))[trellis.first_nodes]
    path_nodes = np.where(
        rows["exit"] < 0, best_nodes, trellis.first_nodes + rows["exit"]
    )
    row_indices = np.flatnonzero(mark_group_ends(starts))
    while (row_indices := row_indices[~starts[row_indices]] - 1).size:
        path_nodes[row_indices] = trellis.tails[best_arcs[path_nodes[row_indices + 1]]]
    path_indices = dict.fromkeys(by_state, path_nodes) | dict.fromkeys(
        by_cost, best_arcs[path_nodes]
    )
    path_values = {
        name: np.concatenate(rows[name])[indices]
        for name, indices in path_indices.items()
    }
    return {**rows, **path_values, "state": path_nodes - trellis.first_nodes}
