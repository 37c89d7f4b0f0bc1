"""Correct clock offsets between labels and GPS loggers, such as local time versus UTC.

A file and a label of similar duration, less than a day apart, yield a candidate shift. Each user's
best shift is applied, and files and labels are matched one-to-one. Both steps run on deduplicated
time intervals, so duplicate recordings or labels are never compared with one another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, has_positive_duration
from waytrace.functions.times import HOUR, from_epoch, to_epoch
from waytrace.operators.parsing import TIME_BOUND_COLUMNS, FILE_KEY
from waytrace.primitives.assignment import solve_min_cost_assignment
from waytrace.primitives.groups import join_lookup, salt_skewed_join
from waytrace.primitives.sequences import Sequences, running_count
from waytrace.sources.scratch import checkpoint, checkpoint_all

_SPAN_KEY = ["user_id", "start", "end"]
_BUCKET_KEY = ["user_id", "period", "length_class"]


@dataclass(frozen=True)
class ClockRules:
    """Clock alignment settings, all in seconds.

    Shifts are multiples of ``step``, up to ``max_shift`` in either direction. A file matches a
    shifted label if their start and end times each differ by at most ``tolerance``.
    """

    tolerance: int = 300
    step: int = 900
    max_shift: int = 14 * HOUR

    def __post_init__(self):
        if not 0 <= 2 * self.tolerance < self.step:
            raise ValueError("the tolerance must be less than half a step")


@dataclass(frozen=True)
class Alignment:
    """Result of clock alignment.

    ``shifts`` has ``user_id, shift_seconds`` for users with at least one file matching a label.
    ``files`` has ``user_id, source_file, shift_seconds, label_line_no, transportation_mode``.
    """

    shifts: DataFrame
    files: DataFrame


def align_clocks(
    files: DataFrame, labels: DataFrame, rules: ClockRules = ClockRules()
) -> Alignment:
    """Find the shift that matches the most files per user, and use it to assign labels to files.

    Files without a positive duration are excluded. Ties go to the shift nearest 0, then the lower
    one. The one-to-one assignment maximises the number of matches, then minimises the total time
    difference. Labels with identical times are assigned in line number order.
    """
    epoch_bounds = [
        to_epoch(bound).alias(name)
        for bound, name in zip(TIME_BOUND_COLUMNS, _SPAN_KEY[1:])
    ]
    files, labels = checkpoint_all(
        files.where(has_positive_duration()).select(*FILE_KEY, *epoch_bounds),
        labels.select("user_id", "line_no", MODE, *epoch_bounds),
    )
    sources, targets = checkpoint_all(
        _spans(files, "source", 0), _spans(labels, "target", 1)
    )
    candidates = checkpoint(_find_candidate_matches(sources, targets, rules))
    shifts = checkpoint(_select_best_shifts(candidates))
    edges = join_lookup(candidates, shifts, ["user_id", "shift_seconds"], ["source"])
    assignments = solve_min_cost_assignment(
        checkpoint(edges.drop("user_id", "shift_seconds"))
    )

    pair_no = F.col("copy") - F.col("sources_before")
    numbered_files = _number_duplicate_spans(files, sources, "source_file").select(
        *FILE_KEY, "source", "copy"
    )
    numbered_labels = _number_duplicate_spans(labels, targets, "line_no").select(
        "target", "copy", "line_no", MODE
    )
    matches = (
        join_lookup(numbered_files, assignments, ["source"], ["copy"])
        .where(pair_no.between(1, F.col("n_pairs")))
        .withColumn("copy", F.col("targets_before") + pair_no)
        .join(numbered_labels, ["target", "copy"])
        .select(*FILE_KEY, F.col("line_no").alias("label_line_no"), MODE)
    )
    with_shifts = join_lookup(
        files.select(FILE_KEY), shifts, ["user_id"], FILE_KEY, "left"
    )
    return Alignment(shifts, with_shifts.join(matches, FILE_KEY, "left"))


def corrected_labels(labels: DataFrame, shifts: DataFrame) -> DataFrame:
    """Shift labels to logger time and add ``shift_seconds``. A null shift is treated as 0."""
    shift = F.zeroifnull("shift_seconds")
    with_shifts = join_lookup(labels, shifts, ["user_id"], ["line_no"], "left")
    return with_shifts.withColumns(
        {bound: from_epoch(to_epoch(bound) + shift) for bound in TIME_BOUND_COLUMNS}
    )


def pairing_report(aligned_files: DataFrame) -> DataFrame:
    """Aggregate ``Alignment.files`` into ``user_id, shift_seconds, n_paired, n_unpaired``."""
    return aligned_files.groupBy("user_id", "shift_seconds").agg(
        F.count("label_line_no").alias("n_paired"),
        F.count_if(F.isnull("label_line_no")).alias("n_unpaired"),
    )


def _spans(df: DataFrame, id_col: str, parity: int) -> DataFrame:
    """Count rows per distinct span and assign ids in sort order for deterministic tie-breaking."""
    counts = df.groupBy(_SPAN_KEY).agg(F.count("*").alias(f"n_{id_col}s"))
    return counts.orderBy(_SPAN_KEY).withColumn(
        id_col, 2 * F.monotonically_increasing_id() + parity
    )


def _number_duplicate_spans(
    df: DataFrame, spans: DataFrame, order_col: str
) -> DataFrame:
    """Add each row's span id and ``copy``, its row number within the span by ``order_col``."""
    numbered = (
        Sequences.of(df, _SPAN_KEY, [order_col]).scan(copy=running_count()).rows()
    )
    return join_lookup(numbered, spans, _SPAN_KEY, [order_col])


def _find_candidate_matches(
    sources: DataFrame, targets: DataFrame, rules: ClockRules
) -> DataFrame:
    """Return matching pairs of file and label spans with their ``shift_seconds`` and ``cost``."""
    start = F.col("start")
    duration = F.col("end") - F.col("start")
    bucket_specs = {
        "period": (start, rules.max_shift + rules.tolerance),
        "length_class": (duration, 2 * rules.tolerance),
    }
    for name, (value, radius) in bucket_specs.items():
        min_bucket, bucket, max_bucket = (
            F.floor((value + n * radius) / (2 * radius + 1)) for n in (-1, 0, 1)
        )
        sources = sources.withColumn(
            name, F.explode(F.sequence(min_bucket, max_bucket))
        )
        targets = targets.withColumn(name, bucket)
    targets = targets.withColumnsRenamed({"start": "label_start", "end": "label_end"})
    file_counts, label_counts = (
        df.groupBy(_BUCKET_KEY).count() for df in (sources, targets)
    )
    pair_counts = file_counts.join(
        label_counts.withColumnRenamed("count", "n_labels"), _BUCKET_KEY
    )
    pair_counts = pair_counts.select(
        *_BUCKET_KEY, (F.col("count") * F.col("n_labels")).alias("n_pairs")
    )
    sources, targets, join_keys = salt_skewed_join(
        sources, targets, pair_counts, ["source"]
    )

    def abs_error(bound: str) -> Column:
        return F.abs(F.col(bound) - F.col(f"label_{bound}") - F.col("shift_seconds"))

    n_steps = F.floor((start - F.col("label_start") + rules.tolerance) / rules.step)
    return (
        sources.join(targets, join_keys)
        .withColumn("shift_seconds", n_steps * rules.step)
        .where(F.abs("shift_seconds") <= rules.max_shift)
        .where(F.greatest(abs_error("start"), abs_error("end")) <= rules.tolerance)
        .withColumn("cost", abs_error("start") + abs_error("end"))
        .select(
            "user_id",
            "shift_seconds",
            "source",
            "n_sources",
            "target",
            "n_targets",
            "cost",
        )
    )


def _select_best_shifts(candidates: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("n_files"), F.abs("shift_seconds"), "shift_seconds")
    return (
        candidates.select("user_id", "shift_seconds", "source", "n_sources")
        .distinct()
        .groupBy("user_id", "shift_seconds")
        .agg(F.sum("n_sources").alias("n_files"))
        .groupBy("user_id")
        .agg(F.min_by("shift_seconds", sort_key).alias("shift_seconds"))
    )
