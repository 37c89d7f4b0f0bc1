"""Machine learning jobs that train on the tables or the delivery at ``source``.

A job saves its trained model to ``<target>/model`` and its holdout metrics to
``<target>/metrics``, then reloads the model for prediction. If ``model_from`` is set to the target
of an earlier run, the job skips training and uses that run's model.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from waytrace.functions.conventions import MODE
from waytrace.models import (
    destination,
    duration,
    legs,
    outliers,
    owners,
    segments,
    suggestions,
    transport_mode,
)
from waytrace.models.training import MAX_TRAIN_ROWS
from waytrace.operators import journeys, parsing
from waytrace.schema import (
    ACTIVITIES,
    DIARY_LABEL_LINES,
    DIARY_LINES,
    PLACES,
    TRACKPOINTS,
)
from waytrace.sources import files
from waytrace.sources.delivery import Delivery
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import checkpoint, new_scratch_path
from waytrace.sources.store import read_tables


def infer_transport_mode(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_from: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train a classifier on labelled tracks and predict the transport mode of every activity.

    Training sets larger than ``max_train_rows`` activities are downsampled to roughly that size.
    """
    return _run_forest(
        transport_mode, spark, source, target, model_from, max_rows=max_train_rows
    )


def predict_trip_duration(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_from: str | None = None,
) -> DataFrame:
    """Train a model and predict each trip's duration from its endpoints, mode and start time."""
    return _run_forest(duration, spark, source, target, model_from)


def predict_destination(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_from: str | None = None,
) -> DataFrame:
    """Train a model on users' travel history and predict each trip's destination from its start."""
    return _run_table_model(destination, spark, source, target, model_from)


def infer_track_owner(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_from: str | None = None,
) -> DataFrame:
    """Train a model to identify users from their tracks and predict each recording's owner."""
    return _run_table_model(owners, spark, source, target, model_from)


def recommend_places(
    spark: SparkSession, source: str, target: str | None = None, k: int = 5
) -> DataFrame:
    """Train a recommender on visit history and recommend unvisited places to each user."""
    target = target or new_scratch_path(spark, "model")
    activities, points, places = read_tables(
        spark, source, ACTIVITIES, TRACKPOINTS, PLACES
    )
    visits = checkpoint(suggestions.get_visited_places(activities, points, places))
    popularity = save_result(
        suggestions.popularity(visits, places), f"{target}/model", "popularity"
    )
    similarities = save_result(
        suggestions.ties(visits, popularity), f"{target}/model", "ties"
    )
    recommendations = checkpoint(
        suggestions.suggest_places(visits, popularity, similarities, k)
    )
    baseline = suggestions.suggest_places(visits, popularity, similarities.limit(0), k)
    save_result(suggestions.evaluate(recommendations, baseline), target, "metrics")
    return recommendations


def detect_mode_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_from: str | None = None,
    diaries: bool = True,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train a model on labelled intervals and segment all raw tracks into single-mode legs.

    Reads ``diary_lines`` and ``diary_label_lines``, or any delivery if ``diaries`` is false.
    Training sets larger than ``max_train_rows`` minutes are downsampled to roughly that size.
    """
    predicted_legs = _find_legs(
        spark, source, target, model_from, diaries, max_train_rows
    )
    leg_columns = [
        *parsing.FILE_KEY,
        "leg_no",
        "fold",
        *parsing.TIME_BOUND_COLUMNS,
        "n_points",
    ]
    return predicted_legs.select(
        *leg_columns, predicted_legs[MODE].alias("predicted_mode")
    )


def journey_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model_from: str | None = None,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Summarise each travel diary journey: main mode, transfers, and access and egress walks."""
    predicted_legs = _find_legs(
        spark, source, target, model_from, diaries=True, max_rows=max_train_rows
    )
    return journeys.summarise_journeys(predicted_legs)


def segment_users(
    spark: SparkSession, source: str, target: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster users by mode share and save the segment summaries to ``<target>/segments``."""
    profiles = checkpoint(
        segments.build_user_profiles(*read_tables(spark, source, ACTIVITIES))
    )
    assignments = segments.assign(profiles, segments.fit(profiles, k))
    save_result(segments.describe(assignments), target, "segments")
    return assignments.select("user_id", "n_activities", "segment")


def unusual_trips(
    spark: SparkSession, source: str, threshold: float = 3.5
) -> DataFrame:
    """Compute outlier scores for activities based on their route, timing and speed."""
    return outliers.score_trip_outliers(
        *read_tables(spark, source, ACTIVITIES, TRACKPOINTS), threshold
    )


def _find_legs(
    spark: SparkSession,
    folder: str,
    target: str | None,
    model_from: str | None,
    diaries: bool,
    max_rows: int,
) -> DataFrame:
    target = target or new_scratch_path(spark, "model")
    if diaries:
        track_lines, label_lines = read_tables(
            spark, folder, DIARY_LINES, DIARY_LABEL_LINES
        )
    else:
        delivery = Delivery(spark, folder)
        track_lines = delivery.track_lines()
        label_lines = delivery.label_lines()
    points = legs.build_labelled_sequences(
        track_lines, parsing.sound_labels(label_lines)
    )
    observations = legs.build_observations(points)
    model_path = f"{model_from or target}/model/legs.json"
    if not model_from:
        files.write_text_atomically(
            spark, model_path, legs.fit(observations, max_rows).to_json()
        )
    model = legs.LegModel.from_json(files.read_text(spark, model_path))
    predicted_legs = checkpoint(legs.split_into_legs(model, observations))
    save_result(legs.evaluate(model, predicted_legs, points), target, "metrics")
    return predicted_legs


def _run_table_model(
    task: ModuleType,
    spark: SparkSession,
    source: str,
    target: str | None,
    model_from: str | None,
) -> DataFrame:
    """Run a model module whose ``fit`` returns a DataFrame."""
    target = target or new_scratch_path(spark, "model")
    examples = checkpoint(
        task.examples(*read_tables(spark, source, ACTIVITIES, TRACKPOINTS))
    )
    if model_from:
        model = spark.read.parquet(f"{model_from}/model")
    else:
        model = save_result(task.fit(examples), target, "model")
    predictions = checkpoint(task.predict(model, examples))
    save_result(task.evaluate(model, predictions), target, "metrics")
    return predictions


def _run_forest(
    task: ModuleType,
    spark: SparkSession,
    source: str,
    target: str | None,
    model_from: str | None,
    **fit_options: int,
) -> DataFrame:
    """Run a model module that defines ``examples``, ``fit``, ``predict`` and ``evaluate``."""
    target = target or new_scratch_path(spark, "model")
    examples = checkpoint(
        task.examples(*read_tables(spark, source, ACTIVITIES, TRACKPOINTS))
    )
    if not model_from and (fitted_model := task.fit(examples, **fit_options)):
        fitted_model.save(f"{target}/model")
        model_from = target
    model = PipelineModel.load(f"{model_from}/model") if model_from else None
    predictions = task.predict(model, examples)
    save_result(task.evaluate(predictions), target, "metrics")
    return predictions
