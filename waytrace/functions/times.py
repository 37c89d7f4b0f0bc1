"""Arithmetic on ``timestamp_ntz`` columns in whole seconds.

``timestamp_diff``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def whole_hours(seconds: Column) -> Column:
    """Convert seconds to hours, truncating toward zero."""
    return F.call_function("div", seconds, F.lit(HOUR))


def to_epoch(time: Column | str) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(F.expr(_EPOCH), time)


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; the inverse of ``to_epoch``."""
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")


def in_year(time: str, year: int) -> Column:
    """Check whether ``time`` is in ``year``, using a range to allow Parquet predicate pushdown."""
    start, end = (
        F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    return (F.col(time) >= start) & (F.col(time) < end)


def hour_of_day(time: Column | str) -> Column:
    """Return the time of day in fractional hours."""
    return F.pmod(to_epoch(time), F.lit(DAY)) / HOUR


def speed_kmh(km: Column | str, seconds: Column | str) -> Column:
    """Return the speed in km/h, or null if ``seconds`` is not positive."""
    seconds = as_column(seconds)
    return F.when(seconds > 0, as_column(km) * HOUR / seconds)
