"""Aggregate legs into door-to-door journeys with travel survey metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE
from waytrace.functions.times import seconds_between
from waytrace.operators.parsing import FILE_KEY

_START, _END = "start_date_time", "end_date_time"


def summarise_journeys(legs: DataFrame) -> DataFrame:
    """Aggregate ``legs`` per file: time span, totals, ``main_mode``, transfers, access and egress.

    The main mode covers the greatest distance, with ties broken by ascending byte order. A *ride*
    is a leg of any known mode except walk, and each ride after the first is a transfer. Access is
    the time before the first ride and egress the time after the last; both are null without a ride.
    """
    time_bounds = F.min(_START).alias(_START), F.max(_END).alias(_END)
    total_distance = F.sum("distance_km").alias("distance_km")
    by_mode = legs.groupBy(*FILE_KEY, MODE).agg(
        *time_bounds, total_distance, F.count("*").alias("n_legs")
    )
    is_ride = F.col(MODE) != "walk"
    first_ride_start = F.min(F.when(is_ride, F.col(_START)))
    last_ride_end = F.max(F.when(is_ride, F.col(_END)))
    return by_mode.groupBy(FILE_KEY).agg(
        *time_bounds,
        total_distance,
        F.sum("n_legs").alias("n_legs"),
        F.min(F.struct(-F.col("distance_km"), MODE))[MODE].alias("main_mode"),
        F.zeroifnull(F.sum(F.when(is_ride, F.col("n_legs"))) - 1).alias("n_transfers"),
        seconds_between(F.min(_START), first_ride_start).alias("access_seconds"),
        seconds_between(last_ride_end, F.max(_END)).alias("egress_seconds"),
    )
