"""Profile raw track files without having to load them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import has_altitude
from waytrace.functions.geo import CELL_DEGREES, grid_cell, has_valid_coordinates
from waytrace.functions.text import strip
from waytrace.operators import parsing
from waytrace.operators.parsing import TIME_BOUND_COLUMNS, FILE_KEY, is_data_line
from waytrace.primitives.groups import with_group_aggregates
from waytrace.sources.scratch import checkpoint

# A file with more data lines than this is too long to load.
MAX_POINTS = 2500


def summarise_files(track_lines: DataFrame) -> DataFrame:
    """Return each file's data line count (``n_lines``) and its first and last lines' timestamps.

    Only those two data lines are parsed. They are selected by line number, so a file in reverse
    order has an end time earlier than its start time.
    """
    data_line_no = F.when(is_data_line(), F.col("line_no"))
    files = parsing.filter_track_lines(track_lines).groupBy(FILE_KEY)
    files = files.agg(
        F.count(data_line_no).alias("n_lines"),
        F.min_by("line", data_line_no).alias("start_date_time"),
        F.max_by("line", data_line_no).alias("end_date_time"),
    )
    return files.withColumns(
        {bound: parsing.parse_line_time(bound) for bound in TIME_BOUND_COLUMNS}
    )


def compute_track_bounds(
    track_lines: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return each track file's data line count, ``too_long`` flag, and start and end times."""
    is_too_long = (F.col("n_lines") > max_points).alias("too_long")
    return summarise_files(track_lines).select(
        *FILE_KEY, "n_lines", is_too_long, *TIME_BOUND_COLUMNS
    )


def find_duplicate_files(track_lines: DataFrame) -> DataFrame:
    """Return files with identical data lines, each with the first file in its duplicate group.

    Files are compared by line count and a 128-bit fingerprint: two hashes of each numbered line,
    each XORed across the file. XOR is order-independent, so no text is shuffled or collected.
    """
    lines = parsing.filter_track_lines(track_lines).where(is_data_line())
    lines = lines.withColumn("line", F.expr(strip("line")))
    fingerprints = lines.groupBy(FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("low_bits"),
        F.bit_xor(F.xxhash64(-F.col("line_no"), "line")).alias("high_bits"),
    )
    grouped = with_group_aggregates(
        checkpoint(fingerprints),
        keys=["n_lines", "low_bits", "high_bits"],
        spread_by=FILE_KEY,
        first=(F.min, F.struct(*FILE_KEY)),
        group_size=(F.sum, F.lit(1)),
    )
    first_file_columns = [
        F.col("first")[name].alias(f"first_{name}") for name in FILE_KEY
    ]
    return grouped.where(F.col("group_size") > 1).select(
        *FILE_KEY, *first_file_columns, "group_size"
    )


def point_cloud(track_lines: DataFrame) -> DataFrame:
    """Return unvalidated ``lon, lat, alt`` from every line with all three, for a scatter plot."""
    positions = parsing.parse_raw_positions(track_lines)
    return positions.select("longitude", "latitude", "altitude").toDF(
        "lon", "lat", "alt"
    )


def build_altitude_grid(
    track_lines: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Compute the raw position count and min, mean and max known altitude per user and cell."""
    altitude = F.when(has_altitude(), F.col("altitude"))
    return (
        parsing.parse_raw_positions(track_lines)
        .where(has_valid_coordinates())
        .groupBy("user_id", *grid_cell(cell_degrees))
        .agg(
            F.count("*").alias("n_points"),
            F.min(altitude).alias("min_alt"),
            F.avg(altitude).alias("mean_alt"),
            F.max(altitude).alias("max_alt"),
        )
    )
