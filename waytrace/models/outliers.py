"""Score how far each trip deviates from typical trips for its user and mode.

A trip's *peers* are the same user's other trips with the same mode. All estimates are
leave-one-out, so an outlier cannot bias its own baseline. When there are few peers, estimates
shrink towards the mean over all trips of the mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, is_valid_point, mode
from waytrace.functions.geo import cell_key, grid_cell
from waytrace.operators.tracks import left_join_activity_metrics, compute_timed_steps
from waytrace.primitives.groups import AggregateSpec, with_group_aggregates
from waytrace.sources.scratch import checkpoint

ASPECTS = ("route", "timing", "speed")

# The mode-level prior has the same weight as this many peers.
_PRIOR_TRIPS = 4.0

# Lower bound on each aspect's standard deviation, however similar the peers are.
_MIN_STDDEV = {"route": 0.5, "timing": 0.5, "speed": 0.15}

_STATIONARY_KMH = 1.5

# Keys are hashed so that null modes form a group and each trip without a user forms its own group.
_GROUPS = {"mode": ["mode_key"], "peers": ["user_key", "mode_key"]}


def score_trip_outliers(
    activities: DataFrame, points: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute outlier scores for every activity.

    Three z-scores measure how unusual the trip's cells are, how unusual its hours of the day are,
    and how much faster (positive) or slower it moves. ``score`` is their Euclidean norm. If it
    reaches ``threshold``, ``reason`` is the aspect with the largest absolute z-score. A stationary
    activity has a null speed score, and all scores are null for one without valid points.
    """
    speeds = (
        compute_timed_steps(points)
        .where(F.col("kmh") > _STATIONARY_KMH)
        .groupBy("activity_id")
        .agg(F.avg(F.log("kmh")).alias("speed"))
    )
    user_key = F.xxhash64("user_id", F.when(F.isnull("user_id"), F.col("id"))).alias(
        "user_key"
    )
    keyed = activities.select("id", "user_id", mode(), user_key)
    trips = checkpoint(
        left_join_activity_metrics(
            keyed.withColumn("mode_key", F.xxhash64(MODE)), speeds
        )
    )
    trips = checkpoint(_with_group_totals(trips, [], trips=(F.sum, F.lit(1))))
    trip_metrics = checkpoint(
        trips.join(_compute_surprisal(trips, points), "activity_id", "left")
    )

    moments = {
        f"{a}{power}": (F.sum, F.pow(a, power)) for a in ASPECTS for power in (0, 1, 2)
    }
    scores = {f"{aspect}_score": _z_score(aspect) for aspect in ASPECTS}
    max_deviation = F.greatest(
        *[
            F.struct(F.abs(f"{a}_score").alias("size"), F.lit(a).alias("aspect"))
            for a in ASPECTS
        ]
    )
    norm = F.sqrt(sum(F.zeroifnull(F.pow(name, 2)) for name in scores))
    return (
        _with_group_totals(trip_metrics, [], **moments)
        .withColumns(scores)
        .withColumn("score", F.when(F.isnotnull("route"), norm))
        .select(
            "activity_id",
            "user_id",
            MODE,
            (F.col("peers_trips") - 1).alias("n_peers"),
            *scores,
            "score",
            F.when(F.col("score") >= threshold, max_deviation["aspect"]).alias(
                "reason"
            ),
        )
    )


def _compute_surprisal(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each trip's mean surprisal over its cells and over its hours.

    Surprisal is the negative log of the smoothed fraction of peers seen in a cell or hour.
    """
    items = (
        points.where(is_valid_point())
        .select("activity_id", cell_key(*grid_cell()), F.hour("date_time"))
        .toDF("activity_id", "route", "timing")
        .unpivot("activity_id", ["route", "timing"], "aspect", "item")
        .distinct()
    )
    item_counts = _with_group_totals(
        checkpoint(items.join(trips.drop(MODE, "speed"), "activity_id")),
        ["aspect", "item"],
        seen=(F.sum, F.lit(1)),
    )
    mode_frequency = (F.col("mode_seen") - 0.5) / F.col("mode_trips")
    surprisal = -F.log(
        _smoothed_mean(
            F.col("peers_seen") - 1, F.col("peers_trips") - 1, mode_frequency
        )
    )
    return item_counts.groupBy("activity_id").agg(
        *[
            F.avg(F.when(F.col("aspect") == name, surprisal)).alias(name)
            for name in ASPECTS[:2]
        ]
    )


def _z_score(aspect: str) -> Column:
    def leave_one_out_sum(group: str, power: int) -> Column:
        return F.col(f"{group}_{aspect}{power}") - F.pow(aspect, power)

    def moment(power: int) -> Column:
        mode_mean = F.try_divide(
            leave_one_out_sum("mode", power), leave_one_out_sum("mode", 0)
        )
        mode_mean = F.coalesce(mode_mean, F.pow(aspect, power))
        return _smoothed_mean(
            leave_one_out_sum("peers", power), leave_one_out_sum("peers", 0), mode_mean
        )

    variance = F.greatest(
        moment(2) - F.pow(moment(1), 2), F.lit(_MIN_STDDEV[aspect] ** 2)
    )
    score = (F.col(aspect) - moment(1)) / F.sqrt(variance)
    # Clip route and timing scores at zero: an unusually common route or hour is not an outlier.
    return score if aspect == "speed" else F.when(score < 0, 0.0).otherwise(score)


def _smoothed_mean(peer_sum: Column, n_peers: Column, mode_mean: Column) -> Column:
    return (peer_sum + _PRIOR_TRIPS * mode_mean) / (n_peers + _PRIOR_TRIPS)


def _with_group_totals(
    df: DataFrame, keys: list[str], **aggregates: AggregateSpec
) -> DataFrame:
    """Add each aggregate as ``mode_<name>`` and ``peers_<name>``, both including the current row."""
    for group, group_keys in _GROUPS.items():
        group_aggregates = {
            f"{group}_{name}": spec for name, spec in aggregates.items()
        }
        df = with_group_aggregates(
            df, [*group_keys, *keys], ["activity_id"], **group_aggregates
        )
    return df
