"""Jobs that process the raw files of the delivery at ``source`` without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waytrace.functions.geo import CELL_DEGREES
from waytrace.operators import archive, clocks, labels, parsing, track_files
from waytrace.operators.clocks import ClockRules
from waytrace.operators.track_files import MAX_POINTS
from waytrace.schema import (
    LABEL_LINES,
    LABELED_IDS,
    MANIFEST,
    TRACK_BLOCKS,
    TRACK_LINES,
    USERS,
)
from waytrace.sources.delivery import Delivery
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import checkpoint, new_scratch_path
from waytrace.sources.store import TableStore


def track_bounds(
    spark: SparkSession, source: str, max_points: int = MAX_POINTS
) -> DataFrame:
    """List each track file's data line count, time range and whether it exceeds ``max_points``."""
    return track_files.compute_track_bounds(
        Delivery(spark, source).track_lines(), max_points
    )


def pack_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact a directory of small files into archive tables that every job accepts in its place.

    ``track_blocks`` preserves each track byte for byte. Returns the ``manifest``, computed from
    the written archive: each track's name, line count, byte count and SHA-256. Tracks already
    packed in ``track_lines`` are copied unchanged.
    """
    delivery = Delivery(spark, source)
    store = TableStore.at(spark, target)
    staged_blocks = store.stage(TRACK_BLOCKS, delivery.track_blocks())
    store.commit(
        replace={
            TRACK_BLOCKS: staged_blocks,
            MANIFEST: archive.manifest(store.read_staged(TRACK_BLOCKS, staged_blocks)),
            TRACK_LINES: TableStore(spark, source).read_or_empty(TRACK_LINES),
            LABEL_LINES: delivery.label_lines(),
            LABELED_IDS: delivery.labeled_ids(),
        }
    )
    return store.read(MANIFEST)


def decode_points(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save all data lines as the typed table ``<target>/points``, flagging malformed rows."""
    points_df = parsing.decode_points(Delivery(spark, source).track_lines())
    return save_result(points_df, target, "points")


def read_labels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save all label lines as the typed table ``<target>/labels``, flagging malformed rows."""
    labels_df = parsing.parse_labels(Delivery(spark, source).label_lines())
    return save_result(labels_df, target, "labels")


def user_point_cloud(
    spark: SparkSession, source: str, target: str | None = None, user_id: str = "128"
) -> DataFrame:
    """Save one user's raw positions as ``<target>/point_cloud`` for altitude plots."""
    point_cloud_df = track_files.point_cloud(
        Delivery(spark, source, user_id).track_lines()
    )
    return save_result(point_cloud_df, target, "point_cloud")


def altitude_grid(
    spark: SparkSession, source: str, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Aggregate raw points into altitude statistics per user and grid cell."""
    return track_files.build_altitude_grid(
        Delivery(spark, source).track_lines(), cell_degrees
    )


def duplicate_track_files(spark: SparkSession, source: str) -> DataFrame:
    """Find track files with duplicate content, regardless of file name or user."""
    return track_files.find_duplicate_files(Delivery(spark, source).track_lines())


def match_labels_exactly(spark: SparkSession, source: str) -> DataFrame:
    """List track files of any size whose time range exactly matches a label, with their modes."""
    return labels.match_exactly(*_read_files_and_labels(Delivery(spark, source)))


def match_labels_by_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Match each track file to the label with the longest time overlap."""
    return labels.match_by_overlap(*_read_files_and_labels(Delivery(spark, source)))


def align_label_clocks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tolerance_seconds: int = ClockRules.tolerance,
) -> DataFrame:
    """Estimate each user's clock offset between labels and logger, and match labels to files."""
    files_df, labels_df = _read_files_and_labels(Delivery(spark, source))
    return save_alignment(files_df, labels_df, target, ClockRules(tolerance_seconds))


def save_alignment(
    files_df: DataFrame,
    labels_df: DataFrame,
    target: str | None,
    rules: ClockRules = ClockRules(),
) -> DataFrame:
    """Save ``aligned_files``, ``corrected_labels`` and a ``pairing_report``; return the first."""
    target = target or new_scratch_path(files_df.sparkSession, "alignment")
    labels_df = checkpoint(labels_df)
    alignment = clocks.align_clocks(files_df, labels_df, rules)
    aligned_df = save_result(alignment.files, target, "aligned_files")
    save_result(
        clocks.corrected_labels(labels_df, alignment.shifts), target, "corrected_labels"
    )
    save_result(clocks.pairing_report(aligned_df), target, "pairing_report")
    return aligned_df


def label_points_by_interval(spark: SparkSession, source: str) -> DataFrame:
    """Assign each raw point the mode of the label whose interval contains its timestamp."""
    delivery = Delivery(spark, source)
    points_df = parsing.parse_valid_points(delivery.track_lines())
    return labels.label_points(
        points_df.select(*parsing.FILE_KEY, "line_no", "date_time"),
        parsing.sound_labels(delivery.label_lines()),
    )


def label_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find overlapping labels with different transport modes for the same user."""
    return labels.find_label_conflicts(
        parsing.sound_labels(Delivery(spark, source).label_lines())
    )


def label_coverage(
    spark: SparkSession, source: str, users_from: str | None = None
) -> DataFrame:
    """Reconcile each user's ``has_label`` flag, ``labeled_ids`` entry, labels and track files."""
    delivery = Delivery(spark, source)
    users_df = TableStore(spark, users_from or source).read_or_empty(USERS)
    return labels.coverage(
        delivery.track_lines(), delivery.label_lines(), delivery.labeled_ids(), users_df
    )


def _read_files_and_labels(delivery: Delivery) -> tuple[DataFrame, DataFrame]:
    files_df = track_files.compute_track_bounds(delivery.track_lines())
    return files_df, parsing.sound_labels(delivery.label_lines())
