"""Constants and column expressions for interpreting the activity and trackpoint tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waytrace.functions.geo import has_valid_coordinates
from waytrace.functions.times import seconds_between

# GPS loggers write this sentinel, or a lower value, when the altitude is missing.
UNKNOWN_ALTITUDE = -777

# An interval of at least six minutes between consecutive points counts as a recording gap.
GAP_SECONDS = 360

MODE = "transportation_mode"


def mode() -> Column:
    """Return the transport mode, normalised to lowercase for comparison and reporting."""
    return F.lower(MODE).alias(MODE)


def has_mode(*modes: str) -> Column:
    """Check whether the mode is in ``modes``, ignoring case but not whitespace or accents."""
    return F.lower(MODE).isin([name.lower() for name in modes])


def duration_seconds() -> Column:
    """Return an activity's or label's duration; negative if reversed, null if a bound is null."""
    return seconds_between("start_date_time", "end_date_time")


def has_positive_duration() -> Column:
    """Check whether an activity or label starts strictly before it ends."""
    return F.col("start_date_time") < F.col("end_date_time")


def has_altitude() -> Column:
    return F.col("altitude") > UNKNOWN_ALTITUDE


def known_altitude() -> Column:
    """Return the altitude as a bigint so differences cannot overflow, or null if unknown."""
    return F.when(has_altitude(), F.col("altitude").cast("bigint"))


def is_valid_point() -> Column:
    """Check whether a point has an activity ID, a timestamp and valid coordinates."""
    return (
        F.expr("activity_id IS NOT NULL AND date_time IS NOT NULL")
        & has_valid_coordinates()
    )
