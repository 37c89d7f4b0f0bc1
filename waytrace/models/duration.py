"""Predict trip duration from endpoints, mode and departure time with a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    SQLTransformer,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import MODE
from waytrace.functions.geo import haversine_km, position
from waytrace.functions.times import hour_of_day, seconds_between
from waytrace.models import training
from waytrace.models.training import TEST, TRAIN, in_fold

FEATURES = ["direct_km", "block_km", "hour", "weekday"]

_MIN_LEAF_ROWS = 10
_LOG_DISTANCE = "log1p(10 * block_km)"

# Smoothing weight, in trips, that shrinks each mode's pace towards the global mean.
_PRIOR_TRIPS = 3.0


def examples(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Build one row per trip with its ``fold``, ``actual_seconds``, mode and ``FEATURES``."""
    corner = position(F.col("first.latitude"), F.col("last.longitude"))
    trips = training.trips(activities, points).withColumn("corner", corner)
    return trips.select(
        "activity_id",
        "fold",
        seconds_between("first.date_time", "last.date_time").alias("actual_seconds"),
        F.coalesce(MODE, F.lit("")).alias(MODE),
        haversine_km("first", "last").alias("direct_km"),
        (haversine_km("first", "corner") + haversine_km("corner", "last")).alias(
            "block_km"
        ),
        hour_of_day("first.date_time").alias("hour"),
        F.weekday("first.date_time").alias("weekday"),
    )


def fit(examples_df: DataFrame) -> PipelineModel | None:
    """Fit the pipeline on the train fold of ``examples``, or return ``None`` if it is empty.

    The target is log duration, which limits the influence of trips with long pauses. Mode is
    target-encoded as the trip's expected duration at that mode's mean pace in the train fold, so
    the forest can distinguish any number of modes.
    """
    train = examples_df.where(in_fold(TRAIN)).withColumn(
        "label", F.log1p("actual_seconds")
    )
    train = train.withColumn("pace", F.col("label") - F.expr(_LOG_DISTANCE))
    n_rows = train.count()
    if not n_rows:
        return None
    pace_encoder = TargetEncoder(
        inputCol="mode_index",
        outputCol="mode_pace",
        labelCol="pace",
        targetType="continuous",
        smoothing=_PRIOR_TRIPS,
        handleInvalid="keep",
    )
    feature_stages = [
        StringIndexer(inputCol=MODE, outputCol="mode_index", handleInvalid="keep"),
        pace_encoder,
        SQLTransformer(
            statement=f"SELECT *, mode_pace + {_LOG_DISTANCE} AS usual FROM __THIS__"
        ),
        VectorAssembler(inputCols=["usual", *FEATURES], outputCol="features"),
    ]
    forest = RandomForestRegressor(
        numTrees=16,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=_MIN_LEAF_ROWS,
        # With fewer rows, no tree can split and a bootstrap sample might be empty.
        bootstrap=n_rows >= 2 * _MIN_LEAF_ROWS,
        featureSubsetStrategy="all",
        seed=training.SEED,
    )
    train = training.in_fixed_order(train, ["activity_id"], n_rows)
    return Pipeline(stages=[*feature_stages, forest]).fit(train)


def predict(model: PipelineModel | None, examples_df: DataFrame) -> DataFrame:
    """Return ``activity_id, fold, actual_seconds, predicted_seconds`` for rows of ``examples``."""
    predictions = (
        model.transform(examples_df)
        if model
        else examples_df.withColumn("prediction", F.lit(None))
    )
    seconds = F.expm1("prediction").alias("predicted_seconds")
    return predictions.select("activity_id", "fold", "actual_seconds", seconds)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute test errors of the model and a train-median baseline."""

    def median_error(estimate: Column) -> Column:
        return F.percentile_approx(
            F.abs(estimate - F.col("actual_seconds")).cast("double"), 0.5
        )

    train_median = predictions.where(in_fold(TRAIN)).agg(
        F.percentile_approx("actual_seconds", 0.5)
    )
    return predictions.where(in_fold(TEST)).agg(
        F.count("*").alias("n_test"),
        median_error(F.col("predicted_seconds")).alias("median_error_seconds"),
        median_error(F.lit(train_median.first()[0])).alias("baseline_error_seconds"),
    )
