"""Overlap queries on time intervals that avoid materializing the overlapping pairs.

Interval endpoints are densely ranked into *ticks* (coordinate compression). Ticks are grouped into
nested *slots* of 1, 4, 16, ... ticks, the nodes of a segment tree. An interval decomposes into a
few disjoint slots (``explode_tiling_slots``), and a tick belongs to one slot per level
(``explode_enclosing_slots``). An interval contains a tick if and only if the two sets share a
slot, and they never share more than one. One side can therefore be pre-aggregated by slot and
joined to the other. An interval with few overlaps produces one or two rows, and the row count
grows logarithmically with the number of overlaps.

Intervals are half-open, from ``start`` (inclusive) to ``end`` (exclusive), and must not be empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.primitives.sequences import Sequences, before, overall, running_count
from waytrace.sources.scratch import checkpoint

SLOT_KEYS = ["level", "slot"]

# Overlap cases: a candidate interval contains the query interval's start, or starts inside it.
HOLDS_START, STARTS_INSIDE = 0, 1


def with_ticks(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint the distinct intervals with ``start_tick`` and ``end_tick``, ranked per key.

    Also adds ``top_level``, an upper bound on the level of any slot within the key's intervals.
    """
    endpoints = checkpoint(intervals).withColumn(
        "instant", F.explode(F.array("start", "end"))
    )
    return checkpoint(
        Sequences.of(endpoints, keys, ["instant", *intervals.drop(*keys).columns])
        .scan(instant_before=before("adjacent", "instant"))
        .with_columns(is_new=~F.col("instant").eqNullSafe(F.col("instant_before")))
        .scan(
            tick=running_count(F.col("is_new")),
            n_ticks=overall("sum", F.expr("int(is_new)")),
        )
        .rows()
        .groupBy(
            *intervals.columns, F.expr(f"{_slot_level_sql('n_ticks - 1')} AS top_level")
        )
        .agg(F.min("tick").alias("start_tick"), F.max("tick").alias("end_tick"))
    )


def explode_tiling_slots(
    intervals: DataFrame, without_start: bool = False
) -> DataFrame:
    """Explode each interval into disjoint slots covering it, optionally excluding its first tick.

    At each level, the slots in ``[low, high)`` fit inside the interval. Those in ``[left, right)``
    are skipped because their parent slots also fit.
    """
    slots_sql = """concat(
        if(low < left, sequence(low, left - 1), array()),
        if(right < high, sequence(right, high - 1), array())
    )"""
    return (
        intervals.selectExpr(
            "*",
            f"explode(sequence(0, {_slot_level_sql('end_tick - start_tick')})) level",
        )
        .selectExpr(
            "*",
            f"-shiftright(-start_tick - {int(without_start)}, 2 * level) AS low",
            "shiftright(end_tick, 2 * level) AS high",
            "least(low + pmod(-low, 4), high) AS left",
            "greatest(high - pmod(high, 4), left) AS right",
        )
        .selectExpr(*intervals.columns, "level", f"explode({slots_sql}) AS slot")
    )


def explode_enclosing_slots(df: DataFrame, tick_col: str) -> DataFrame:
    """Explode each row into the slots containing ``tick_col``, one per level up to ``top_level``."""
    levels = df.selectExpr("*", "explode(sequence(0, top_level)) AS level")
    return levels.selectExpr("*", f"shiftright({tick_col}, 2 * level) AS slot")


def prepare_overlap_join(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Explode two sets of intervals so that an equi-join matches each overlapping pair exactly once.

    Both inputs must come from the same ``with_ticks`` call. The ``way`` column indicates whether
    the candidate interval contains the query interval's start or starts inside that interval.
    Returns the query rows, the candidate rows and the join keys.
    """

    def explode_slots(df: DataFrame, start_case: int, extent_case: int) -> DataFrame:
        start_slots = explode_enclosing_slots(df, "start_tick").withColumn(
            "way", F.lit(start_case)
        )
        extent_slots = explode_tiling_slots(
            df, without_start=extent_case == STARTS_INSIDE
        )
        return start_slots.unionByName(
            extent_slots.withColumn("way", F.lit(extent_case))
        )

    query_slots = explode_slots(
        queries, start_case=HOLDS_START, extent_case=STARTS_INSIDE
    )
    candidate_slots = explode_slots(
        candidates, start_case=STARTS_INSIDE, extent_case=HOLDS_START
    )
    return query_slots, candidate_slots, [*keys, "way", *SLOT_KEYS]


def _slot_level_sql(n_ticks: str) -> str:
    """Return a SQL expression for the highest level whose slots span at most ``n_ticks``."""
    return f"int((length(bin({n_ticks})) - 1) div 2)"
