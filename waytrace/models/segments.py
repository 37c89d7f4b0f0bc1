"""Segment users by k-means clustering of their transport mode shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE, has_mode
from waytrace.models import training
from waytrace.sources.scratch import checkpoint

MAIN_MODES = ("walk", "bike", "bus", "car", "taxi", "subway")
SHARE_COLUMNS = [f"{name}_share" for name in (*MAIN_MODES, "other")]

Centres = list[list[float]]


def build_user_profiles(activities: DataFrame) -> DataFrame:
    """Compute ``n_activities`` and ``SHARE_COLUMNS`` for each user with labelled activities."""
    conditions = [*map(has_mode, MAIN_MODES), ~has_mode(*MAIN_MODES)]
    shares = [
        training.share(condition).alias(name)
        for condition, name in zip(conditions, SHARE_COLUMNS, strict=True)
    ]
    labelled = activities.dropna(subset=["user_id", MODE])
    return labelled.groupBy("user_id").agg(F.count("*").alias("n_activities"), *shares)


def fit(users: DataFrame, k: int) -> Centres:
    """Return ``k`` cluster centres, or one per distinct profile if there are fewer than ``k``.

    Duplicate profiles are clustered as one weighted point.
    """
    distinct_profiles = checkpoint(users.groupBy(SHARE_COLUMNS).count())
    n_profiles = distinct_profiles.count()
    if n_profiles <= k:
        return sorted(map(list, distinct_profiles.select(SHARE_COLUMNS).take(k)))
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    vectors = assembler.transform(
        training.in_fixed_order(distinct_profiles, SHARE_COLUMNS, n_profiles)
    )
    model = KMeans(
        k=k, weightCol="count", maxIter=100, tol=1e-4, seed=training.SEED
    ).fit(vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    return sorted(_reseed_empty_clusters(distinct_profiles, centres, k))


def assign(users: DataFrame, centres: Centres) -> DataFrame:
    """Add ``segment``, the index of the nearest cluster centre."""
    return users.withColumn(
        "segment", _nearest_centre(centres)["segment"] if centres else F.lit(0)
    )


def describe(segmented_users: DataFrame) -> DataFrame:
    """Return each segment's user count and mean profile."""
    means = [F.avg(name).alias(name) for name in SHARE_COLUMNS]
    return segmented_users.groupBy("segment").agg(F.count("*").alias("n_users"), *means)


def _reseed_empty_clusters(profiles: DataFrame, centres: Centres, k: int) -> Centres:
    """Reseed each cluster that k-means left empty at the profile farthest from its nearest centre."""
    while True:
        assignments = profiles.select(
            _nearest_centre(centres).alias("nearest"),
            F.array(SHARE_COLUMNS).alias("mix"),
        )
        farthest = F.max(F.struct("nearest.distance", "mix")).alias("worst")
        nonempty_clusters = assignments.groupBy("nearest.segment").agg(farthest).take(k)
        if len(nonempty_clusters) == k:
            return centres
        centres = [centres[row.segment] for row in nonempty_clusters] + [
            max(row.worst for row in nonempty_clusters).mix
        ]


def _nearest_centre(centres: Centres) -> Column:
    def build_candidate(segment: int, centre: list[float]) -> Column:
        distance = sum(
            F.pow(F.col(name) - value, 2) for name, value in zip(SHARE_COLUMNS, centre)
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(
        F.array(
            *[build_candidate(*indexed_centre) for indexed_centre in enumerate(centres)]
        )
    )
