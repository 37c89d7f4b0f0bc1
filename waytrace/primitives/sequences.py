"""Skew-resistant window functions over ordered groups of any size.

A Spark window sorts each group in a single task, which fails when one activity, user or cell
accounts for much of a table. ``Sequences`` first computes the group sizes. Groups within
``max_group_rows``, normally all of them, use regular windows. Larger groups are range-sorted and
split into *blocks* of at most that many rows. Each window is then evaluated within a block and
combined with a *carry*: the contribution of the other blocks, computed from one summary row per
block. Both paths produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.times import as_column
from waytrace.primitives.sizing import (
    repartition_by_row_count,
    broadcast_if_small,
    max_group_rows,
    get_shuffle_partitions,
)
from waytrace.sources.scratch import checkpoint

# Block ID: 0 for unsplit groups, otherwise positive and increasing in sort order.
BLOCK_COLUMN = "_block"
_CONSTANT_KEY_COLUMN = "_sequence"

AggregateKind = Literal["sum", "min", "max", "nearest", "adjacent"]

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the rows before, up to or after the current row, or over its whole group.

    ``nearest`` returns the closest non-null value. ``adjacent`` is ``lag`` or ``lead`` and is
    intended for values that are never null. ``name`` is set if the value is a named column.
    """

    kind: AggregateKind
    value: Column
    reach: Literal["before", "up_to", "after", "overall"]
    name: str | None = None

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Build the window expression for this aggregate."""
        window = Window.partitionBy(*partition_cols)
        looks_ahead = self.reach == "after"
        if self.kind == "adjacent":
            return (F.lead if looks_ahead else F.lag)(self.value).over(
                window.orderBy(*order)
            )
        if self.kind == "nearest" and looks_ahead and self.name:
            # Using `lead` avoids a second sort, but it only supports IGNORE NULLS in SQL.
            return F.expr(f"lead({self.name}) IGNORE NULLS").over(
                window.orderBy(*order)
            )
        if self.reach != "overall":
            # UNBOUNDED FOLLOWING frames take quadratic time, so `after` reverses the sort order.
            window = window.orderBy(
                *map(F.desc if looks_ahead else F.asc, order)
            ).rowsBetween(Window.unboundedPreceding, 0 if self.reach == "up_to" else -1)
        if self.kind == "nearest":
            return F.last(self.value, ignorenulls=True).over(window)
        return _AGGREGATES[self.kind](self.value).over(window)

    def block_summary(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate that a block contributes to the other blocks."""
        if self.kind in _AGGREGATES:
            return _AGGREGATES[self.kind](self.value)
        agg_fn = F.min_by if self.reach == "after" else F.max_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def across_blocks(self, summary_col: str, keys: Sequence[str]) -> Column:
        """Return each block's carry as a window expression over the block summaries."""
        frame_type = "before" if self.reach == "up_to" else self.reach
        return WindowAggregate(self.kind, F.col(summary_col), frame_type).over(
            keys, [BLOCK_COLUMN]
        )

    def combine(self, local: Column, carry: Column) -> Column:
        if self.reach == "overall":
            return F.coalesce(carry, local)
        if self.kind == "sum":
            return F.coalesce(local + carry, local, carry)
        return {"min": F.least, "max": F.greatest}.get(self.kind, F.coalesce)(
            local, carry
        )


def before(kind: AggregateKind, value: Column | str) -> WindowAggregate:
    """Aggregate over the preceding rows of the group; null for the first row."""
    return WindowAggregate(kind, as_column(value), "before")


def up_to(kind: AggregateKind, value: Column | str) -> WindowAggregate:
    """Aggregate over the preceding rows and the current row."""
    return WindowAggregate(kind, as_column(value), "up_to")


def after(kind: AggregateKind, value: Column | str) -> WindowAggregate:
    """Aggregate over the following rows of the group; null for the last row."""
    return WindowAggregate(
        kind, as_column(value), "after", value if isinstance(value, str) else None
    )


def overall(kind: Literal["sum", "min", "max"], value: Column | str) -> WindowAggregate:
    """Aggregate over the whole group."""
    return WindowAggregate(kind, as_column(value), "overall")


def running_count(condition: Column | None = None) -> WindowAggregate:
    """Return a running count of rows matching ``condition``, or the 1-based row number if omitted."""
    return up_to(
        "sum", F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and sorted by ``order``. ``n_blocks`` is 0 if no group is split."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_blocks: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: DataFrame | None = None,
        longest: int | None = None,
    ) -> Sequences:
        """Compute group sizes, which runs one job over the key columns, and split large groups.

        If ``df`` is expensive to compute, pass a cheaper ``sizes``: one row per group with the
        keys and a ``count`` that is an upper bound on its row count. Passing ``longest``, a known
        upper bound for all groups, may skip the job. Keys must not be null, and rows that tie in
        ``order`` must be interchangeable for subsequent aggregates.
        """
        keys, order = tuple(keys), tuple(order)
        max_rows = max_group_rows(df.sparkSession)
        sizes = df.groupBy(*keys).count() if sizes is None else sizes
        large_groups = sizes.where(F.col("count") > max_rows)
        if (longest is not None and longest <= max_rows) or large_groups.isEmpty():
            return cls(df, keys, order)

        large_groups = checkpoint(large_groups)
        n_groups, n_rows = large_groups.agg(F.count("*"), F.sum("count")).first()
        hot_keys = broadcast_if_small(large_groups.select(*keys), n_groups)
        unsplit_df = df.join(hot_keys, list(keys), "left_anti").withColumn(
            BLOCK_COLUMN, F.lit(0)
        )
        split_df = _split_into_blocks(
            df.join(hot_keys, list(keys), "left_semi"), keys + order
        )
        return cls(
            unsplit_df.unionByName(split_df),
            keys,
            order,
            _estimate_max_blocks(df, n_rows, n_groups),
        )

    @classmethod
    def single(cls, df: DataFrame, order: Sequence[str], n_rows: int) -> Sequences:
        """Treat all ``n_rows`` rows as one sequence, for running totals over a whole table.

        As with any large group, only the block summaries (one row each) go to a single task.
        """
        split_df = _split_into_blocks(
            df.withColumn(_CONSTANT_KEY_COLUMN, F.lit(0)), order
        )
        return cls(
            split_df,
            (_CONSTANT_KEY_COLUMN,),
            tuple(order),
            _estimate_max_blocks(df, n_rows, 1),
        )

    @property
    def is_cut(self) -> bool:
        return self.n_blocks > 0

    @property
    def piece(self) -> list[str]:
        """The window partition columns, which identify a group or block of bounded size."""
        return [*self.keys, BLOCK_COLUMN] if self.is_cut else [*self.keys]

    def rows(self) -> DataFrame:
        return self.frame.drop(BLOCK_COLUMN, _CONSTANT_KEY_COLUMN)

    def whole_groups(self) -> DataFrame:
        """Return the rows of the groups that were not split."""
        return (
            self.frame.where(F.col(BLOCK_COLUMN) == 0).drop(BLOCK_COLUMN)
            if self.is_cut
            else self.frame
        )

    def cut_groups(self) -> Sequences:
        """Return the groups that were split into blocks. Only valid if ``is_cut``."""
        return self.where(F.col(BLOCK_COLUMN) > 0)

    def reordered(self, order: Sequence[str]) -> Sequences:
        """Change the sort order without recomputing group sizes."""
        df = self.frame
        if self.is_cut:
            split_df = _split_into_blocks(
                self.cut_groups().rows(), [*self.keys, *order]
            )
            df = self.frame.where(F.col(BLOCK_COLUMN) == 0).unionByName(split_df)
        return replace(self, frame=df, order=tuple(order))

    def in_bounded_tasks(self, n_rows: int) -> Sequences:
        """Repartition to bound the task size of later windows that process ``n_rows`` in total."""
        return replace(
            self, frame=repartition_by_row_count(self.frame, self.piece, n_rows)
        )

    def where(self, condition: Column) -> Sequences:
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: Column) -> Sequences:
        return replace(self, frame=self.frame.withColumns(columns))

    def joined(
        self, other: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> Sequences:
        """Join ``other``, which must have at most one match per row so that no group grows."""
        return replace(self, frame=self.frame.join(other, list(on), how))

    def with_previous(self, *columns: str) -> Sequences:
        """Add a ``previous`` struct of the preceding row's ``columns``; null for the first row."""
        return self.scan(previous=before("adjacent", F.struct(*columns)))

    def with_next(self, *columns: str) -> Sequences:
        """Add a ``next`` struct of the following row's ``columns``; null for the last row."""
        return self.scan(next=after("adjacent", F.struct(*columns)))

    def with_neighbours(self, *columns: str) -> Sequences:
        """Add both ``previous`` and ``next``."""
        row = F.struct(*columns)
        return self.scan(previous=before("adjacent", row), next=after("adjacent", row))

    def scan(self, **aggregates: WindowAggregate) -> Sequences:
        """Add one column per window aggregate."""
        df = self.frame.withColumns(
            {name: agg.over(self.piece, self.order) for name, agg in aggregates.items()}
        )
        if self.is_cut:
            combined = {
                name: agg.combine(F.col(name), F.col("_carried")[name])
                for name, agg in aggregates.items()
            }
            carries = broadcast_if_small(self._carries(aggregates), self.n_blocks)
            df = (
                df.join(carries, self.piece, "left")
                .withColumns(combined)
                .drop("_carried")
            )
        return replace(self, frame=df)

    def _carries(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        summary_cols = [
            agg.block_summary(self.order).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_cols = [
            agg.across_blocks(name, self.keys).alias(name)
            for name, agg in aggregates.items()
        ]
        blocks = self.cut_groups().frame.groupBy(self.piece).agg(*summary_cols)
        return checkpoint(
            blocks.select(*self.piece, F.struct(*carry_cols).alias("_carried"))
        )


def _split_into_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows and assign block IDs, checkpointing so that the IDs stay stable across reads."""
    max_rows = F.lit(max_group_rows(df.sparkSession))
    block_id = F.call_function("div", F.monotonically_increasing_id(), max_rows) + 1
    return checkpoint(df.orderBy(*order).withColumn(BLOCK_COLUMN, block_id))


def _estimate_max_blocks(df: DataFrame, n_rows: int, n_groups: int) -> int:
    """Estimate the block count: full blocks plus partial ones at group and partition boundaries."""
    spark = df.sparkSession
    return (
        math.ceil(n_rows / max_group_rows(spark))
        + n_groups
        + 2 * get_shuffle_partitions(spark)
    )
