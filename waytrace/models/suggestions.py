"""Place recommendations using item-based collaborative filtering.

For each pair of places with a common visitor, the model stores the fraction of the first place's
visitors who also visited the second. A user's score for a place is the sum of these similarities
squared over the places they visited, so a few strong similarities outweigh many weak ones. Short
lists are padded with popular places. The set of places is fixed, which bounds the rows per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waytrace.models import training
from waytrace.models.training import TEST, TRAIN, in_fold
from waytrace.operators.places import PlaceIndex
from waytrace.operators.tracks import with_user_id
from waytrace.primitives.groups import union_all
from waytrace.primitives.sequences import Sequences, running_count
from waytrace.primitives.sizing import broadcast_if_small

_USER_PLACE_KEY = ["user_id", "place_id"]

# Smoothing term added to each place's visitor count to down-weight places with few visitors.
_PRIOR_VISITORS = 10.0


def get_visited_places(
    activities: DataFrame, points: DataFrame, places: DataFrame
) -> DataFrame:
    """Return ``user_id, place_id, fold`` per visited place; the first visit date sets the fold."""
    matched_points = PlaceIndex(places).locate(points.where(F.isnotnull("date_time")))
    arrivals = matched_points.groupBy("activity_id", "place_id").agg(
        F.min("date_time").alias("arrived")
    )
    visits = with_user_id(arrivals, activities).groupBy(_USER_PLACE_KEY)
    return visits.agg(training.fold(F.min("arrived")).alias("fold"))


def popularity(visits: DataFrame, places: DataFrame) -> DataFrame:
    """Rank all places by their visitor count in the train fold, breaking ties by lowest id.

    Returns ``place_id, n_visitors, rank``.
    """
    counts = (
        visits.where(in_fold(TRAIN))
        .groupBy("place_id")
        .agg(F.count("*").alias("n_visitors"))
    )
    counts = places.select("place_id").join(counts, "place_id", "left").fillna(0)
    counts = counts.withColumn("order", -F.col("n_visitors"))
    ranked = Sequences.single(counts, ["order", "place_id"], places.count())
    return ranked.scan(rank=running_count()).rows().drop("order")


def ties(visits: DataFrame, ranked_places: DataFrame) -> DataFrame:
    """Compute place similarities from the train fold as ``known_id, place_id, share``."""
    user_places = visits.where(in_fold(TRAIN)).groupBy("user_id")
    user_places = user_places.agg(F.collect_list("place_id").alias("all"))
    return (
        user_places.withColumn("known_id", F.explode("all"))
        .select("known_id", F.explode("all").alias("place_id"))
        .groupBy("known_id", "place_id")
        .count()
        .join(
            ranked_places.selectExpr("place_id AS known_id", "n_visitors"), "known_id"
        )
        .selectExpr(
            "known_id",
            "place_id",
            f"count / (n_visitors + {_PRIOR_VISITORS}D) AS share",
        )
    )


def suggest_places(
    visits: DataFrame, ranked_places: DataFrame, similarities: DataFrame, k: int
) -> DataFrame:
    """Recommend the top ``k`` new places for each user in the train fold.

    Returns ``user_id, suggestion_no, place_id, score, hit``.
    """
    train_visits = visits.where(in_fold(TRAIN))
    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + k)).alias("rank")
    fallbacks = (
        train_visits.groupBy("user_id")
        .count()
        .select("user_id", ranks, F.lit(0.0).alias("share"))
    )
    ranked_places, similarities = (
        broadcast_if_small(df, df.count()) for df in (ranked_places, similarities)
    )
    candidates = train_visits.withColumnRenamed("place_id", "known_id").join(
        similarities, "known_id"
    )
    score_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "rank")
    return (
        union_all(
            [
                candidates.join(ranked_places, "place_id"),
                fallbacks.join(ranked_places, "rank"),
            ]
        )
        .groupBy(*_USER_PLACE_KEY, "rank")
        .agg(F.round(F.sum(F.pow("share", 2)), 9).alias("score"))
        .join(visits, _USER_PLACE_KEY, "left")
        .where(~F.col("fold").eqNullSafe(TRAIN))
        .withColumn("suggestion_no", F.row_number().over(score_window))
        .where(F.col("suggestion_no") <= k)
        .withColumn("hit", F.col("fold").eqNullSafe(TEST))
        .select("user_id", "suggestion_no", "place_id", "score", "hit")
    )


def evaluate(suggestions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return one row with the suggestion count and the model and popularity baseline hit counts."""
    combined = union_all(
        [suggestions.select("hit"), baseline.selectExpr("hit AS baseline_hit")]
    )
    return combined.agg(
        F.count("hit").alias("n_suggestions"),
        F.count_if("hit").alias("n_hits"),
        F.count_if("baseline_hit").alias("n_baseline_hits"),
    )
