"""Predict which user made a trip from its start and end locations.

The model is a decision list. Each feature (``clue``) is the cell of one trip endpoint, or the cells
of both, at grid resolutions from building to district scale. Each feature maps to the user whose
trips contain it most often, and a trip's most reliable feature determines the prediction. A small
cell visited by only one user is strong evidence, even if that user has few trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.geo import cell_key, grid_cell
from waytrace.models import training
from waytrace.models.training import TEST, TRAIN, in_fold
from waytrace.operators.tracks import ORDER_BY_TIME, get_track_endpoints
from waytrace.primitives.groups import join_lookup

UNOWNED = "unowned"

_GRID_DEGREES = (0.0005, 0.002, 0.008, 0.064)

# Pseudocount of trips by other users, which discounts features with few observations.
_PRIOR_TRIPS = 0.1

# Fallback feature shared by every trip, so it maps to the most frequent user.
_ANYWHERE = 0


def examples(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Build ``fold``, ``actual_user`` and ``clues`` for each track with at least two valid points."""
    features = [F.lit(_ANYWHERE).cast("bigint")]
    for degrees in _GRID_DEGREES:
        endpoints = [
            cell_key(*grid_cell(degrees, endpoint)) for endpoint in ("first", "last")
        ]
        for cells in (
            endpoints[:1],
            endpoints[1:],
            [F.least(*endpoints), F.greatest(*endpoints)],
        ):
            features.append(F.xxhash64(F.lit(degrees), *cells))
    owners = activities.selectExpr("id AS activity_id", "user_id AS actual_user")
    fold = F.when(F.isnull("actual_user"), UNOWNED).otherwise(
        training.fold("first.date_time")
    )
    tracks = get_track_endpoints(points, ORDER_BY_TIME).join(
        owners, "activity_id", "left"
    )
    return tracks.select(
        "activity_id",
        fold.alias("fold"),
        "actual_user",
        F.array_distinct(F.array(features)).alias("clues"),
    )


def fit(examples_df: DataFrame) -> DataFrame:
    """Fit ``clue, user_id, reliability`` rules on the train fold of ``examples``."""
    top_user = F.max(F.struct("count", "actual_user"))
    return (
        examples_df.where(in_fold(TRAIN))
        .select(F.explode("clues").alias("clue"), "actual_user")
        .groupBy("clue", "actual_user")
        .count()
        .groupBy("clue")
        .agg(
            top_user["actual_user"].alias("user_id"),
            (top_user["count"] / (F.sum("count") + _PRIOR_TRIPS)).alias("reliability"),
        )
    )


def predict(rules: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Return ``activity_id, fold, actual_user, predicted_user`` for rows of ``examples``.

    To avoid skew, the fallback feature is excluded from the join and other hot keys are salted.
    """
    best_rule = F.max(F.struct("reliability", "user_id"))
    if fallback := rules.where(F.col("clue") == _ANYWHERE).first():
        fields = [
            F.lit(fallback[name]).alias(name) for name in ("reliability", "user_id")
        ]
        best_rule = F.greatest(best_rule, F.struct(*fields))
    features = examples_df.withColumn(
        "clue", F.explode(F.array_remove("clues", _ANYWHERE))
    ).drop("clues")
    return (
        join_lookup(features, rules, ["clue"], ["activity_id"], "left")
        .groupBy("activity_id", "fold", "actual_user")
        .agg(best_rule["user_id"].alias("predicted_user"))
    )


def evaluate(rules: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and a most-frequent-user baseline."""

    def accuracy(prediction: Column) -> Column:
        return training.share(F.col("actual_user") == prediction)

    fallback = rules.where(F.col("clue") == _ANYWHERE).first()
    return predictions.where(in_fold(TEST)).agg(
        F.count("*").alias("n_test"),
        accuracy(F.col("predicted_user")).alias("accuracy"),
        accuracy(F.lit(fallback and fallback.user_id)).alias("baseline_accuracy"),
    )
