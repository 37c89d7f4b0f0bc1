"""Repair tracks with out-of-order timestamps, dropping as few points as possible.

Each track keeps its longest non-decreasing subsequence of timestamps, scanned forwards or, if that
keeps more points, backwards. Tracks that are already in order never leave the JVM.

A very long track is first split into segments wherever all preceding timestamps are less than all
following ones (a *rise*) or greater than them (a *fall*). A forward subsequence can cross any rise
but no fall, and the opposite holds for a backward one, so segments can be solved independently.
Only segments that are still too long use the tiled algorithm.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.times import to_epoch
from waytrace.operators.cleaning import KEPT
from waytrace.operators.tracks import ORDER_BY_ID, tracks
from waytrace.primitives.batches import (
    Arrays,
    get_group_slices,
    map_groups,
    build_output_schema,
)
from waytrace.primitives.chains import (
    find_longest_subsequences,
    mark_longest_subsequence,
)
from waytrace.primitives.groups import join_lookup, union_all
from waytrace.primitives.sequences import (
    Sequences,
    after,
    before,
    overall,
    running_count,
)
from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.schema import TRACKPOINTS
from waytrace.sources.scratch import checkpoint

_SEGMENT_KEYS = ["activity_id", "n_rises", "n_falls"]


def repair_time_order(points: DataFrame) -> DataFrame:
    """Return every point with its ``status``, its track's ``reversed`` flag and its new ``seq``.

    The status is ``kept``, ``out_of_order``, or ``unusable`` if the activity or timestamp is null.
    Equal timestamps are allowed. Ties between subsequences go to the one whose first differing
    point is scanned earlier. ``seq`` numbers an activity's kept points from 1 in scan order.
    """
    timed_tracks = tracks(
        points, ORDER_BY_ID, TRACKPOINTS.columns, F.isnotnull("date_time")
    )
    lagged_points = timed_tracks.scan(
        time_before=before("adjacent", "date_time")
    ).rows()
    unordered_ids = (
        lagged_points.where("date_time < time_before").select("activity_id").distinct()
    )
    flags = checkpoint(
        _flag_out_of_order_points(
            timed_tracks.joined(prepare_lookup_table(unordered_ids), ["activity_id"])
        )
    )

    is_kept = F.isnull("dropped")
    is_reversed = F.isnotnull("reversed")
    seq = F.when(is_reversed, F.col("n_kept") + 1 - F.col("seq")).otherwise(
        F.col("seq")
    )
    dropped_points = flags.where("dropped").select("id", "dropped")
    reversed_tracks = (
        flags.where("reversed").select("activity_id", "reversed").distinct()
    )
    repaired_points = (
        timed_tracks.joined(prepare_lookup_table(dropped_points), ["id"], "left")
        .joined(prepare_lookup_table(reversed_tracks), ["activity_id"], "left")
        .scan(seq=running_count(is_kept), n_kept=overall("sum", is_kept.cast("int")))
        .rows()
        .select(
            *TRACKPOINTS.columns,
            F.when(is_kept, KEPT).otherwise("out_of_order").alias("status"),
            is_reversed.alias("reversed"),
            F.when(is_kept, seq).alias("seq"),
        )
    )
    unusable_points = points.where("activity_id IS NULL OR date_time IS NULL").select(
        TRACKPOINTS.columns
    )
    return union_all(
        [repaired_points, unusable_points.withColumn("status", F.lit("unusable"))]
    )


def _flag_out_of_order_points(unordered_tracks: Sequences) -> DataFrame:
    """Return ``activity_id, id, reversed, dropped`` based on each track's longest subsequence."""

    def build_candidate(is_reversed: bool, stretch: Column, flag_column: str) -> Column:
        candidate = F.struct(
            F.lit(is_reversed).alias("reversed"), stretch.alias("stretch")
        )
        return F.when(F.col(flag_column), candidate)

    # A stretch is a range of segments that one subsequence can span, numbered in scan order.
    candidates = F.array(
        build_candidate(False, F.col("n_falls"), "forwards"),
        build_candidate(True, -F.col("n_rises"), "backwards"),
    )
    memberships = _mark_longest_subsequences(unordered_tracks).select(
        "activity_id", "id", F.array_compact(candidates).alias("chains")
    )
    memberships = checkpoint(memberships)
    best_candidates = (
        memberships.select("activity_id", F.explode("chains").alias("chain"))
        .groupBy("activity_id", "chain")
        .count()
        .groupBy("activity_id")
        .agg(F.min_by("chain", F.struct(-F.col("count"), "chain")).alias("best"))
    )
    is_dropped = ~F.array_contains("chains", F.col("best"))
    joined = join_lookup(memberships, best_candidates, ["activity_id"], ["id"])
    return joined.select(
        "activity_id", "id", "best.reversed", is_dropped.alias("dropped")
    )


def _mark_longest_subsequences(sequences: Sequences) -> DataFrame:
    """Flag the points in each segment's longest subsequence, ``forwards`` and ``backwards``."""
    columns = [*_SEGMENT_KEYS, "id", "second"]
    sequences = sequences.with_columns(second=to_epoch("date_time"))
    default_keys = dict.fromkeys(_SEGMENT_KEYS[1:], F.lit(0).cast("bigint"))
    short_segments = sequences.whole_groups().withColumns(default_keys).select(columns)
    tiled_results = []
    if sequences.is_cut:
        is_rise = F.col("latest_before") < F.least("second", "earliest_after")
        is_fall = F.col("earliest_before") > F.greatest("second", "latest_after")
        segmented_tracks = (
            sequences.cut_groups()
            .scan(
                earliest_before=before("min", "second"),
                latest_before=before("max", "second"),
                earliest_after=after("min", "second"),
                latest_after=after("max", "second"),
            )
            .scan(n_rises=running_count(is_rise), n_falls=running_count(is_fall))
        )
        segments = Sequences.of(
            checkpoint(segmented_tracks.rows().select(columns)),
            _SEGMENT_KEYS,
            ORDER_BY_ID,
        )
        short_segments = short_segments.unionByName(segments.whole_groups())
        tiled_results = (
            [_mark_longest_subsequences_tiled(segments.cut_groups())]
            if segments.is_cut
            else []
        )
    schema = build_output_schema(
        short_segments, [*_SEGMENT_KEYS, "id"], "forwards boolean, backwards boolean"
    )
    return union_all(
        [
            map_groups(
                short_segments,
                _SEGMENT_KEYS,
                ORDER_BY_ID,
                _longest_subsequences_kernel,
                schema,
            ),
            *tiled_results,
        ]
    )


def _longest_subsequences_kernel(points: Arrays, starts: np.ndarray) -> Arrays:
    forward_mask, backward_mask = np.ones((2, len(starts)), bool)
    for segment in get_group_slices(starts):
        if segment.stop - segment.start > 1:
            forward_mask[segment] = mark_longest_subsequence(points["second"][segment])
            backward_mask[segment] = mark_longest_subsequence(
                points["second"][segment][::-1]
            )[::-1]
    return {**points, "forwards": forward_mask, "backwards": backward_mask}


def _mark_longest_subsequences_tiled(segments: Sequences) -> DataFrame:
    keys = [*_SEGMENT_KEYS, "turned"]
    is_reversed = F.col("turned")
    both_directions = segments.rows().withColumn(
        "turned", F.explode(F.lit([False, True]))
    )
    sort_key = F.when(is_reversed, F.bitwise_not("id")).otherwise(F.col("id"))
    ranked_points = checkpoint(
        Sequences.of(both_directions.withColumn("read", sort_key), keys, ["read"])
        .scan(step=running_count(), n=overall("sum", F.lit(1)))
        .reordered(["second", "read"])
        .scan(rank=running_count())
        .with_columns(step=F.col("step") - 1, rank=F.col("rank") - 1)
        .rows()
    )
    members = find_longest_subsequences(ranked_points, keys).withColumn(
        "member", F.lit(True)
    )
    is_member = F.isnotnull("member")
    return (
        ranked_points.join(members, [*keys, "step"], "left")
        .groupBy(*_SEGMENT_KEYS, "id")
        .agg(
            F.max(is_member & ~is_reversed).alias("forwards"),
            F.max(is_member & is_reversed).alias("backwards"),
        )
    )
