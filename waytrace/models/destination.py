"""Predict a trip's destination cell from historical trip frequencies.

The model is a table that grows with the number of users. For each *context*, such as a user or a
(user, origin) pair, it stores every destination and its support. The prediction is the destination
with the highest support across the trip's contexts. If there is no match, it falls back to the most
frequent destination overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE
from waytrace.functions.geo import cell_key, unpack_cell_key, grid_cell
from waytrace.models import training
from waytrace.models.training import TEST, TRAIN, in_fold

_CONTEXTS = [
    ("user_id", "origin"),
    ("user_id", "part_of_day"),
    ("user_id",),
    ("origin", MODE),
]
_EVERYONE = "everyone"

# Pseudocount added to each context's total, which discounts contexts with few observations.
_PRIOR_TRIPS = 1.0

# People tend to make return trips, so each trip is also counted in reverse with this weight.
_RETURN_WEIGHT = 0.7


def examples(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Build one row per trip with its ``fold``, features known at departure and ``destination``."""
    return training.trips(activities, points).select(
        "activity_id",
        "fold",
        "user_id",
        MODE,
        F.floor(F.hour("first.date_time") / 6).alias("part_of_day"),
        cell_key(*grid_cell(point="first")).alias("origin"),
        cell_key(*grid_cell(point="last")).alias("destination"),
    )


def fit(examples_df: DataFrame) -> DataFrame:
    """Fit ``kind, context, candidate, support, rank`` on the train fold of ``examples``."""
    train = examples_df.where(in_fold(TRAIN)).withColumnRenamed(
        "destination", "candidate"
    )
    reversed_trips = train.withColumns(
        {
            "origin": F.col("candidate"),
            "candidate": F.col("origin"),
            "part_of_day": F.lit(None),
            "trips": F.lit(_RETURN_WEIGHT),
        }
    )
    window = Window.partitionBy("kind", "context")
    support = F.col("trips") / (F.sum("trips").over(window) + _PRIOR_TRIPS)
    candidates = (
        _explode_contexts(
            train.withColumn("trips", F.lit(1.0)).unionByName(reversed_trips)
        )
        .groupBy("kind", "context", "candidate")
        .agg(F.round(F.sum("trips"), 6).alias("trips"))
        .withColumn(
            "rank", F.row_number().over(window.orderBy(F.desc("trips"), "candidate"))
        )
        .withColumn("support", support)
        .select("kind", "context", "candidate", "support", "rank")
    )
    fallback = (
        train.groupBy("candidate")
        .count()
        .orderBy(F.desc("count"), "candidate")
        .limit(1)
    )
    return candidates.union(
        fallback.selectExpr(f"'{_EVERYONE}'", "0", "candidate", "0D", "1")
    )


def predict(model: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Return the actual and predicted destination cells for rows of ``examples``."""
    # A user's most frequent destination is a poor prediction for a trip that starts there. This
    # excludes at most one cell, so only the top two candidates per context are needed.
    is_plausible = F.col("kind").contains("origin") | (
        F.col("candidate") != F.col("origin")
    )
    best_candidates = (
        _explode_contexts(examples_df)
        .join(model.where(F.col("rank") <= 2), ["kind", "context"])
        .where(is_plausible)
        .groupBy("activity_id")
        .agg(
            F.max(F.struct(F.round("support", 9), "candidate"))["candidate"].alias(
                "winner"
            )
        )
    )
    return (
        examples_df.join(best_candidates, "activity_id", "left")
        .withColumn("winner", F.coalesce("winner", _most_frequent_destination(model)))
        .select(
            "activity_id",
            "fold",
            *unpack_cell_key("destination", "actual"),
            *unpack_cell_key("winner", "predicted"),
        )
    )


def evaluate(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the test hit rates of the model and a most-frequent-cell baseline."""
    actual, predicted = (
        cell_key(F.col(f"{name}_x"), F.col(f"{name}_y"))
        for name in ("actual", "predicted")
    )
    return predictions.where(in_fold(TEST)).agg(
        F.count("*").alias("n_test"),
        training.share(actual == predicted).alias("hit_rate"),
        training.share(actual == _most_frequent_destination(model)).alias(
            "baseline_hit_rate"
        ),
    )


def _explode_contexts(trips: DataFrame) -> DataFrame:
    """Return one row per trip and context, skipping contexts with a null in any column."""

    def build_context(columns: tuple[str, ...]) -> Column:
        all_non_null = F.forall(F.array(*map(F.isnotnull, columns)), lambda x: x)
        return F.struct(
            F.lit(" and ".join(columns)).alias("kind"),
            F.when(all_non_null, F.xxhash64(*columns)).alias("context"),
        )

    contexts = F.array(*map(build_context, _CONTEXTS))
    return trips.select("*", F.inline(contexts)).where(F.isnotnull("context"))


def _most_frequent_destination(model: DataFrame) -> Column:
    row = model.where(F.col("kind") == _EVERYONE).first()
    return F.lit(row.candidate if row else None).cast("bigint")
