"""Jobs that clean, transform and export the tracks in the store at ``source``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS
from waytrace.functions.geo import CELL
from waytrace.functions.times import MINUTE
from waytrace.operators import (
    calibration,
    cleaning,
    climbs,
    geometries,
    release,
    simplify,
    smoothing,
    stays,
    time_order,
)
from waytrace.operators.cleaning import KEPT, MAX_KMH
from waytrace.schema import ACTIVITIES, BIGINT, BOOLEAN, QUARANTINED_POINTS, TRACKPOINTS
from waytrace.sources import geojson, partitions, scratch
from waytrace.sources.outputs import save_result
from waytrace.sources.store import TableStore, read_tables

RELEASE_SECRET = "spark.waytrace.releaseSecret"

ORDERED_POINTS = QUARANTINED_POINTS.extended(
    "ordered_points", reversed=BOOLEAN, seq=BIGINT
)
MISORDERED_POINTS = ORDERED_POINTS.extended("misordered_points")


def clean_trackpoints(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_kmh: float = MAX_KMH,
) -> DataFrame:
    """Move invalid points, duplicate timestamps and spikes from the point table to quarantine.

    ``target`` behaves as in the repair jobs. For a large table, only the affected partitions are
    rewritten. Returns the status of every kept or quarantined point.
    """
    store = TableStore.for_change(spark, source, target)
    classified = cleaning.classify_points(store.read(TRACKPOINTS), max_kmh)
    is_kept = F.col("status") == KEPT
    if partitions.should_partition(store, TRACKPOINTS):
        partitions.move_rows(
            store, classified.where(~is_kept), TRACKPOINTS, QUARANTINED_POINTS
        )
    else:
        valid, quarantined = store.stage_split(QUARANTINED_POINTS, classified, is_kept)
        store.commit(
            replace={TRACKPOINTS: valid}, append={QUARANTINED_POINTS: quarantined}
        )
    return cleaning.point_statuses(
        store.read(TRACKPOINTS), store.read(QUARANTINED_POINTS), KEPT
    )


def repair_time_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Make timestamps non-decreasing by reversing backward tracks and dropping the fewest points.

    Writes the kept points with their ``seq`` to ``ordered_points`` and the rest to
    ``misordered_points`` in the store at ``target``, which may equal ``source``. Returns the status
    of every point.
    """
    store = TableStore.at(spark, target)
    repaired = time_order.repair_time_order(*read_tables(spark, source, TRACKPOINTS))
    ordered, misordered = store.stage_split(
        ORDERED_POINTS, repaired, F.col("status") == KEPT
    )
    store.commit(replace={ORDERED_POINTS: ordered, MISORDERED_POINTS: misordered})
    all_points = store.read(ORDERED_POINTS).union(store.read(MISORDERED_POINTS))
    return all_points.select("id", "activity_id", "status", "reversed", "seq")


def find_climbs(
    spark: SparkSession, source: str, threshold: int = climbs.MIN_GAIN
) -> DataFrame:
    """Detect significant climbs from base to peak, ignoring dips smaller than ``threshold``."""
    return climbs.find_climbs(*read_tables(spark, source, TRACKPOINTS), threshold)


def fill_missing_altitudes(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing altitudes from neighbouring points in the track."""
    return cleaning.fill_missing_altitudes(*read_tables(spark, source, TRACKPOINTS))


def calibrate_altitudes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the ground level of every visited cell and the offset of every altimeter.

    Saves ``ground_levels`` and corrected ``points`` under ``target``. Returns the observations per
    activity and cell, along with both estimates.
    """
    target = target or scratch.new_scratch_path(spark, "calibration")
    points = calibration.filter_ground_points(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )
    fitted = scratch.checkpoint(calibration.calibrate(points))
    save_result(
        fitted.select(*CELL, "ground_level").dropDuplicates(CELL),
        target,
        "ground_levels",
    )
    save_result(calibration.apply_calibration(points, fitted), target, "points")
    return fitted


def split_at_gaps(
    spark: SparkSession, source: str, min_gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Split activities into continuous segments at recording gaps."""
    return cleaning.split_at_gaps(
        *read_tables(spark, source, TRACKPOINTS), min_gap_seconds
    )


def resample_tracks(
    spark: SparkSession, source: str, period_seconds: int = MINUTE
) -> DataFrame:
    """Resample all tracks to a common time grid, at one-minute intervals by default."""
    return cleaning.resample(*read_tables(spark, source, TRACKPOINTS), period_seconds)


def smooth_tracks(
    spark: SparkSession,
    source: str,
    noise: float = 100.0,
    drift_per_second: float = 9.0,
) -> DataFrame:
    """Reduce jitter in the recorded positions with a Kalman filter."""
    return smoothing.smooth(
        *read_tables(spark, source, TRACKPOINTS), noise, drift_per_second
    )


def simplify_tracks(
    spark: SparkSession, source: str, tolerance: float = 0.0001
) -> DataFrame:
    """Keep only the points that define each track's shape."""
    return simplify.simplify(*read_tables(spark, source, TRACKPOINTS), tolerance)


def stay_points(
    spark: SparkSession, source: str, radius_km: float = 0.2, min_seconds: int = 1200
) -> DataFrame:
    """Detect stay points, where a user stayed within ``radius_km`` for at least ``min_seconds``."""
    return stays.detect_stay_points(
        *read_tables(spark, source, TRACKPOINTS), radius_km, min_seconds
    )


def export_track_geometries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export activities as GeoJSON lines to ``<target>/tracks`` and read their vertices back."""
    path = f"{target or scratch.new_scratch_path(spark, 'export')}/tracks"
    lines, chunks = geometries.track_lines(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    )
    geojson.write_features(lines, path)
    if chunks is not None:
        geojson.append_long_features(chunks, path)
    return geojson.read_vertices(spark, path)


def publish_masked_tracks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Pseudonymise the points that are safe to share and write them to ``<target>/release``.

    Pseudonyms are deterministic for a given ``secret``. It defaults to the
    ``spark.waytrace.releaseSecret`` setting or, if that is unset, a random per-session value.
    Counts of withheld points are written to ``<target>/withheld``. Returns the published points
    with their ids, which are omitted from the release.
    """
    if not secret and not spark.conf.get(RELEASE_SECRET, None):
        spark.conf.set(RELEASE_SECRET, secrets.token_hex())
    target = target or scratch.new_scratch_path(spark, "release")
    tables = read_tables(spark, source, ACTIVITIES, TRACKPOINTS)
    masked = release.mask_points(*tables, secret or spark.conf.get(RELEASE_SECRET))
    published = masked.where(F.isnull("reason")).drop("reason")
    save_result(
        published.select(release.RELEASE_COLUMNS).orderBy(release.RELEASE_COLUMNS),
        target,
        "release",
    )
    withheld = (
        masked.dropna(subset="reason")
        .groupBy("reason")
        .agg(F.count("*").alias("n_points"))
    )
    save_result(withheld, target, "withheld")
    return published
