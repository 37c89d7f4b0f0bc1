"""Find users who were at the same place at the same time, using a spatiotemporal self-join.

Space and time are divided into *buckets* a few times wider than the encounter thresholds. On the
*host* side of the join, each GPS fix is keyed by its own bucket. On the *visitor* side, it is
replicated to every bucket within range. Visitors are joined first to the other users in a bucket
and only then to those users' fixes, so a user's own fixes are never paired and fixes with no other
user nearby are pruned early.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import is_valid_point
from waytrace.functions.geo import KM_PER_DEGREE, coordinates, haversine_km
from waytrace.functions.times import DAY, from_epoch, to_epoch
from waytrace.operators.tracks import POSITION_COLUMNS, get_user_points, with_user_id
from waytrace.primitives.graphs import connected_components
from waytrace.primitives.groups import salt_skewed_join, with_group_aggregates
from waytrace.primitives.sizing import broadcast_if_small, max_group_rows
from waytrace.sources.scratch import checkpoint

MEETING_KM = 0.1
MEETING_SECONDS = 60

_HOST = ["bucket", "user_b"]

# Bucket width in search radii. Wider buckets mean less replication but more false positives.
_BUCKET_REACHES = 5


def find_encounters(
    activities: DataFrame, points: DataFrame, max_km: float, max_seconds: int
) -> DataFrame:
    """Return ``user_a < user_b``, the earlier ``second`` and ``n_pairs`` per matching fix pair.

    Each user's fixes are deduplicated first; ``n_pairs`` counts the original point pairs.
    """
    visitors, hosts, join_condition = _prepare_join_sides(
        activities, points, max_km, max_seconds
    )
    return visitors.join(hosts, join_condition).select(
        "user_a",
        "user_b",
        F.least("second", "host.second").alias("second"),
        (F.col("count") * F.col("host.count")).alias("n_pairs"),
    )


def find_encounter_days(
    activities: DataFrame, points: DataFrame, max_km: float, max_seconds: int
) -> DataFrame:
    """Return ``user_a < user_b`` and each epoch ``day`` they met, based on the earlier fix.

    The semi join stops at the first match for each fix, so fix pairs are never materialised.
    """
    visitors, hosts, join_condition = _prepare_join_sides(
        activities, points, max_km, max_seconds
    )
    second = F.col("second")
    days = F.sequence(F.floor((second - max_seconds) / DAY), F.floor(second / DAY))
    matches_day = F.floor(F.least(second, "host.second") / DAY) == F.col("day")
    matched = visitors.withColumn("day", F.explode(days)).join(
        hosts, join_condition & matches_day, "left_semi"
    )
    return matched.select("user_a", "user_b", "day").distinct()


def pair_up(visitors: DataFrame, presence: DataFrame) -> DataFrame:
    """Join each visitor fix to the users with higher ids in its bucket, salting skewed buckets."""
    pair_counts = presence.groupBy("bucket").agg(
        (F.count("*") * F.sum("n_fixes")).alias("n_pairs")
    )
    visitors, presence, join_keys = salt_skewed_join(
        visitors, presence, pair_counts, ["user_a", "second"]
    )
    return visitors.join(presence, join_keys).where(F.col("user_a") < F.col("user_b"))


def summarise_user_encounters(
    activities: DataFrame,
    points: DataFrame,
    max_km: float = MEETING_KM,
    max_seconds: int = MEETING_SECONDS,
) -> DataFrame:
    """Return the point pair count, distinct day count and first encounter time per user pair."""
    return (
        find_encounters(activities, points, max_km, max_seconds)
        .groupBy("user_a", "user_b")
        .agg(
            F.sum("n_pairs").alias("n_point_pairs"),
            F.count_distinct(F.floor(F.col("second") / DAY)).alias("n_days"),
            from_epoch(F.min("second")).alias("first_met"),
        )
    )


def find_companion_groups(
    activities: DataFrame, points: DataFrame, min_days: int = 2
) -> DataFrame:
    """Group users into connected components, linking those who met on at least ``min_days`` days.

    The group id is its lowest user id. A user with valid points but no companions is a singleton.
    """
    days = find_encounter_days(activities, points, MEETING_KM, MEETING_SECONDS)
    companions = (
        days.groupBy("user_a", "user_b").count().where(F.col("count") >= min_days)
    )
    components = connected_components(
        companions.select("user_a", "user_b").toDF("source", "target")
    )
    groups = with_group_aggregates(
        components.withColumnRenamed("node", "user_id"),
        keys=["component"],
        spread_by=["user_id"],
        group_id=(F.min, "user_id"),
        group_size=(F.sum, F.lit(1)),
    )
    valid_activity_ids = points.where(is_valid_point()).select("activity_id").distinct()
    users = with_user_id(valid_activity_ids, activities).select("user_id").distinct()
    return users.join(groups, "user_id", "left").select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _prepare_join_sides(
    activities: DataFrame, points: DataFrame, max_km: float, max_seconds: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the visitor side, the host side and the condition of the encounter join."""
    grid = _SpaceTimeGrid(max_km, max_seconds)
    fixes = checkpoint(
        get_user_points(points, activities)
        .groupBy("user_id", to_epoch("date_time").alias("second"), *POSITION_COLUMNS)
        .count()
    )
    hosts = fixes.select(
        grid.own_bucket().alias("bucket"),
        F.col("user_id").alias("user_b"),
        F.struct("second", *POSITION_COLUMNS, "count").alias("host"),
    )
    presence = checkpoint(_summarise_bucket_presence(hosts))

    second = F.col("second")
    visitors = (
        pair_up(
            grid.with_buckets_in_reach(fixes.withColumnRenamed("user_id", "user_a")),
            presence,
        )
        .where(
            second.between(F.col("arrived") - max_seconds, F.col("left") + max_seconds)
        )
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)))
    )
    host_key_aliases = {key: f"host_{key}" for key in (*_HOST, "slice")}
    join_condition = (F.abs(second - F.col("host.second")) <= max_seconds) & (
        haversine_km("host") <= max_km
    )
    for key, host_key in host_key_aliases.items():
        join_condition &= F.col(key) == F.col(host_key)
    return (
        visitors,
        _salt_skewed_buckets(hosts, presence).withColumnsRenamed(host_key_aliases),
        join_condition,
    )


def _summarise_bucket_presence(hosts: DataFrame) -> DataFrame:
    """Return the time range, fix count and number of salts (``n_slices``) per bucket and user."""
    rows_per_salt = math.isqrt(10 * max_group_rows(hosts.sparkSession))
    return hosts.groupBy(_HOST).agg(
        F.min("host.second").alias("arrived"),
        F.max("host.second").alias("left"),
        F.count("*").alias("n_fixes"),
        F.ceil(F.count("*") / rows_per_salt).alias("n_slices"),
    )


def _salt_skewed_buckets(hosts: DataFrame, presence: DataFrame) -> DataFrame:
    """Salt the fixes in skewed buckets to distribute their comparisons across tasks."""
    skewed_keys = presence.where(F.col("n_slices") > 1).select(*_HOST, "n_slices")
    return hosts.join(
        broadcast_if_small(skewed_keys, skewed_keys.count()), _HOST, "left"
    ).select(
        *hosts.columns,
        F.pmod(F.xxhash64("host"), F.coalesce("n_slices", F.lit(1))).alias("slice"),
    )


class _SpaceTimeGrid:
    """A grid of time periods and latitude bands, split into patches of similar ground width.

    Patch indices wrap around each band, so the antimeridian and the poles need no special case.
    Bucket ids are hashes; a collision only adds candidates that the exact predicate filters out.
    """

    def __init__(self, max_km: float, max_seconds: int):
        # The tolerance prevents rounding errors from excluding a fix at exactly max_km.
        self._reach_degrees = max_km / KM_PER_DEGREE + 1e-7
        self._reach_seconds = max_seconds
        self._band_degrees = _BUCKET_REACHES * self._reach_degrees
        self._period_seconds = _BUCKET_REACHES * max(max_seconds, 1)

    def own_bucket(self) -> Column:
        latitude, longitude = coordinates()
        band = self._band(latitude)
        n_patches = self._n_patches(band)
        patch = F.pmod(self._patch(longitude, n_patches), n_patches)
        return F.xxhash64(band, patch, self._period(F.col("second")))

    def with_buckets_in_reach(self, fixes: DataFrame) -> DataFrame:
        latitude, longitude = coordinates()
        second = F.col("second")
        n_patches = F.col("n_patches")
        radius = self._reach_degrees
        sin_lon_delta = math.sin(math.radians(radius)) / F.cos(F.radians(latitude))
        lon_delta = F.nanvl(F.degrees(F.asin(sin_lon_delta)), F.lit(180.0))
        west, east = (
            self._patch(longitude + sign * lon_delta, n_patches) for sign in (-1, 1)
        )
        bands = F.sequence(self._band(latitude - radius), self._band(latitude + radius))
        patches = F.sequence("west", F.least("east", F.col("west") + n_patches - 1))
        periods = F.sequence(
            self._period(second - self._reach_seconds),
            self._period(second + self._reach_seconds),
        )
        return (
            fixes.withColumn("band", F.explode(bands))
            .withColumn("n_patches", self._n_patches(F.col("band")))
            .withColumns({"west": west, "east": east})
            .withColumn("patch", F.explode(patches))
            .withColumn("period", F.explode(periods))
            .selectExpr(
                *fixes.columns,
                "xxhash64(band, pmod(patch, n_patches), period) AS bucket",
            )
        )

    def _band(self, latitude: Column) -> Column:
        return F.floor(latitude / self._band_degrees)

    def _n_patches(self, band: Column) -> Column:
        circumference = 360 * F.cos(F.radians((band + 0.5) * self._band_degrees))
        return F.greatest(F.floor(circumference / self._band_degrees), F.lit(1))

    def _period(self, second: Column) -> Column:
        return F.floor(second / self._period_seconds)

    @staticmethod
    def _patch(longitude: Column, n_patches: Column) -> Column:
        return F.floor(longitude / 360 * n_patches)
