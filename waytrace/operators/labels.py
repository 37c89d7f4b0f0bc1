"""Match manually annotated labels to files, points and other labels.

All functions expect valid labels (``parsing.sound_labels``). Ties between labels are broken by the
lowest line number. Overlaps are resolved with ``primitives.intervals``, so a user whose labels all
overlap costs little more to process than one whose labels are disjoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE
from waytrace.functions.times import to_epoch
from waytrace.operators.parsing import (
    TIME_BOUND_COLUMNS,
    FILE_KEY,
    parse_user_ids,
    sound_labels,
)
from waytrace.operators.track_files import compute_track_bounds
from waytrace.primitives import intervals
from waytrace.primitives.groups import salt_skewed_join, union_all
from waytrace.primitives.sequences import Sequences, after, before
from waytrace.primitives.sizing import repartition_by_row_count, fits_broadcast
from waytrace.sources.scratch import checkpoint

USER_KEY = ["user_id"]
RECORDED_SPAN_KEY = ["user_id", *TIME_BOUND_COLUMNS]

# Bin widths for the range join of points to timeline segments: about 17 minutes and 12 days.
_PERIOD_SECONDS = (2**10, 2**20)

# Points are streamed through the label join, so this many count as one row when sizing partitions.
_POINTS_PER_ROW = 4


def deduplicate_label_modes(labels: DataFrame) -> DataFrame:
    """Return one mode per user, start and end.

    Many copies of one recording create a hot key when joined to this table. Checkpoint it first:
    Spark splits a skewed key only if neither join side comes directly from an aggregation.
    """
    return labels.groupBy(RECORDED_SPAN_KEY).agg(F.min_by(MODE, "line_no").alias(MODE))


def with_exact_mode(
    df: DataFrame, labels: DataFrame, output_col: str = MODE
) -> DataFrame:
    """Add the mode of the label with the same user, start and end, or null if there is none."""
    modes = checkpoint(deduplicate_label_modes(labels)).withColumnRenamed(
        MODE, output_col
    )
    return df.join(modes, RECORDED_SPAN_KEY, "left")


def match_exactly(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the files whose user, start and end exactly match a label, with that label's mode."""
    return (
        with_exact_mode(files, labels)
        .where(F.isnotnull(MODE))
        .select(*FILE_KEY, *TIME_BOUND_COLUMNS, MODE)
    )


def build_label_timeline(labels: DataFrame) -> DataFrame:
    """Flatten each user's labels into disjoint ``[start, end)`` segments with one label each.

    Input labels are inclusive at both ends.
    """
    spans = _spans(labels, "line_no", MODE).withColumn("end", F.col("end") + 1)
    spans = intervals.with_ticks(spans.where("start < end"), USER_KEY)
    slot_keys = [*USER_KEY, *intervals.SLOT_KEYS]
    ticks = spans.selectExpr(
        "user_id",
        "top_level",
        "stack(2, start_tick, start, end_tick, end) AS (tick, start)",
    ).distinct()
    first_label = F.min(F.struct("line_no", MODE)).alias("label")
    slot_labels = checkpoint(
        intervals.explode_tiling_slots(spans).groupBy(slot_keys).agg(first_label)
    )
    active_labels = (
        intervals.explode_enclosing_slots(ticks, "tick")
        .join(slot_labels, slot_keys, "left")
        .groupBy("user_id", "start")
        .agg(F.min("label").alias("label"))
    )
    group_sizes = spans.groupBy(USER_KEY).agg((2 * F.count("*")).alias("count"))
    return (
        Sequences.of(active_labels, USER_KEY, ["start"], group_sizes)
        .with_previous("label")
        .where(~F.col("label").eqNullSafe(F.col("previous.label")))
        .scan(end=after("adjacent", "start"))
        .rows()
        .where(F.isnotnull("label"))
        .select("user_id", "start", "end", "label")
    )


def label_points(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label_line_no`` and the mode of the label that covers each point's ``date_time``.

    This is a binned range join: timeline segments are replicated to every bin they overlap. They
    are disjoint, so a bin holds a bounded number of them and a point matches at most one. The few
    segments that last for weeks (or for centuries, because of a typo) use wider bins.
    """
    short_width, long_width = _PERIOD_SECONDS
    binned_segments = checkpoint(
        build_label_timeline(labels)
        .selectExpr(
            "*", f"if(end - start > {long_width}, {long_width}, {short_width}) AS width"
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(start / width), floor((end - 1) / width))) period",
        )
        .withColumnRenamed("label", "found")
    )
    labelled = points.withColumns(
        {"second": to_epoch("date_time"), "label": F.lit(None)}
    )
    rows_per_width = dict(binned_segments.groupBy("width").count().collect()) or {
        short_width: 0
    }
    for width, n_rows in rows_per_width.items():
        segments = binned_segments.where(F.col("width") == width)
        binned_points = labelled.withColumn("period", F.floor(F.col("second") / width))
        labelled = _look_up_labels(binned_points, segments, n_rows).selectExpr(
            *points.columns, "second", "coalesce(label, found) AS label"
        )
    return labelled.selectExpr(
        *points.columns, "label.line_no AS label_line_no", f"label.{MODE}"
    )


def match_by_overlap(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Match each file with a positive duration to the label with the longest overlap, if any.

    Within a slot, labels and files are sorted by end time. The overlap stops at the label's end if
    the label ends first, and at the file's end otherwise. In both cases the ranking of labels does
    not depend on the file, so a running maximum in each direction finds the best one.
    """
    spans = union_all([_spans(files, "source_file"), _spans(labels, "line_no", MODE)])
    spans = intervals.with_ticks(spans.where("start < end"), USER_KEY)
    file_spans = spans.where(F.isnotnull("source_file"))
    probe_side, build_side, join_keys = intervals.prepare_overlap_join(
        file_spans, spans.where(F.isnotnull("line_no")), USER_KEY
    )

    # Labels that contain the file's start all overlap from there, so their own start is irrelevant.
    effective_start = F.when(
        F.col("way") == intervals.STARTS_INSIDE, F.col("start")
    ).otherwise(0)
    best_preceding = before("max", _label_rank_struct(F.col("end") - effective_start))
    best_following = after("max", _label_rank_struct(-effective_start))
    candidates = (
        Sequences.of(
            checkpoint(probe_side.unionByName(build_side)),
            join_keys,
            ["end", "line_no"],
        )
        .scan(ending_first=best_preceding, ending_later=best_following)
        .rows()
        .where(F.isnotnull("source_file"))
        .withColumn("label", F.explode(F.array("ending_first", "ending_later")))
        .where(F.isnotnull("label"))
    )
    overlap = F.least("end", "label.end") - F.greatest("start", "label.start")
    best_label = F.max(
        F.struct(overlap.alias("overlap"), "label.priority", f"label.{MODE}")
    )
    best_matches = candidates.groupBy(FILE_KEY).agg(best_label.alias("winner"))
    overlap_seconds = F.coalesce("winner.overlap", F.lit(0))
    return file_spans.join(best_matches, FILE_KEY, "left").select(
        *FILE_KEY,
        (-F.col("winner.priority")).alias("label_line_no"),
        f"winner.{MODE}",
        overlap_seconds.alias("overlap_seconds"),
        (overlap_seconds / (F.col("end") - F.col("start"))).alias("coverage"),
    )


def find_label_conflicts(labels: DataFrame) -> DataFrame:
    """Return labels that overlap a same-user label with a different mode, with conflict counts.

    Per slot, the conflict count is the total label count minus the count for the label's own mode.
    The first conflicting line is the slot's lowest line number or, if that line has the same mode,
    the lowest among the other modes.
    """
    spans = intervals.with_ticks(
        _spans(labels, "line_no", MODE).where("start < end"), USER_KEY
    )
    probe_side, build_side, join_keys = intervals.prepare_overlap_join(
        spans, spans, USER_KEY
    )

    # Aggregate to one row per slot and mode present on either side of the join.
    slot_window = Window.partitionBy(join_keys)
    mode_min_line = F.col("own_first")
    slot_min_line = F.col("first")
    slot_conflicts = (
        union_all(
            [
                build_side.select(*join_keys, MODE, "line_no"),
                probe_side.select(*join_keys, MODE),
            ]
        )
        .groupBy(*join_keys, MODE)
        .agg(F.count("line_no").alias("n_own"), F.min("line_no").alias("own_first"))
        .withColumn("n_others", F.sum("n_own").over(slot_window) - F.col("n_own"))
        .withColumn("first", F.min(mode_min_line).over(slot_window))
        .withColumn(
            "runner_up", F.min(F.nullif(mode_min_line, slot_min_line)).over(slot_window)
        )
        .withColumn(
            "first_other",
            F.when(mode_min_line == slot_min_line, F.col("runner_up")).otherwise(
                slot_min_line
            ),
        )
        .where(F.col("n_others") > 0)
    )
    return (
        probe_side.join(slot_conflicts, [*join_keys, MODE])
        .groupBy("user_id", "line_no", MODE)
        .agg(
            F.sum("n_others").alias("n_conflicts"),
            F.min("first_other").alias("first_conflict_line_no"),
        )
    )


def coverage(
    track_lines: DataFrame,
    label_lines: DataFrame,
    id_lines: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Summarise label coverage per user.

    The result has the stored ``has_label`` flag, whether the user is in the id list, and the counts
    of labels, files and exactly matched files.
    """
    labels = sound_labels(label_lines)
    files = with_exact_mode(compute_track_bounds(track_lines), labels)
    user_records = union_all(
        [
            users.withColumnRenamed("id", "user_id"),
            track_lines.select("user_id").distinct(),
            label_lines.select("user_id"),
            labels.select("user_id", "line_no"),
            files.select(*FILE_KEY, MODE),
        ]
    )
    counts = user_records.groupBy("user_id").agg(
        F.max("has_label").alias("has_label"),
        F.count("line_no").alias("n_labels"),
        F.count("source_file").alias("n_files"),
        F.count(MODE).alias("n_matched_files"),
    )
    return counts.join(
        parse_user_ids(id_lines), F.col("user_id") == F.col("id"), "left"
    ).select(
        "user_id",
        "has_label",
        F.isnotnull("id").alias("listed"),
        "n_labels",
        "n_files",
        "n_matched_files",
    )


def _look_up_labels(
    points: DataFrame, segments: DataFrame, n_segments: int
) -> DataFrame:
    """Add ``found``, the label of the timeline segment that contains each point's ``second``.

    Each task holds a bounded number of segments in memory and streams its points. If there are too
    many segments to broadcast, an extra pass over the points sizes the partitions and detects
    skewed bins.
    """
    join_keys = [*USER_KEY, "period"]
    if fits_broadcast(points.sparkSession, n_segments):
        probe_side = points
        build_side = F.broadcast(segments)
    else:
        point_counts = checkpoint(
            points.groupBy(join_keys).agg(F.count("*").alias("n_pairs"))
        )
        n_rows = (
            n_segments
            + (point_counts.agg(F.sum("n_pairs")).first()[0] or 0) // _POINTS_PER_ROW
        )
        *sides, join_keys = salt_skewed_join(
            points, segments, point_counts, points.columns, salts_per_group=2
        )
        probe_side, build_side = (
            repartition_by_row_count(side, join_keys, n_rows) for side in sides
        )
        build_side = build_side.hint("shuffle_hash")
    key_aliases = {key: f"filed_{key}" for key in join_keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    join_conditions.append(F.expr("second >= start AND second < end"))
    joined = probe_side.join(
        build_side.withColumnsRenamed(key_aliases), join_conditions, "left"
    )
    return joined.select(*points.columns, "found")


def _spans(df: DataFrame, *columns: str) -> DataFrame:
    start, end = (to_epoch(bound) for bound in TIME_BOUND_COLUMNS)
    return df.select("user_id", *columns, start.alias("start"), end.alias("end"))


def _label_rank_struct(score: Column) -> Column:
    """Build a sortable label struct whose maximum is the best match; null for file rows."""
    priority = (-F.col("line_no")).alias("priority")
    label = F.struct(score.alias("score"), priority, "start", "end", MODE)
    return F.when(F.isnotnull("line_no"), label)
