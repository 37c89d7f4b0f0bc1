"""Random forest classifier that predicts an activity's transport mode from movement features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS, MODE, mode
from waytrace.functions.times import speed_kmh
from waytrace.models import training
from waytrace.models.training import MAX_TRAIN_ROWS, TEST, TRAIN, UNLABELED, in_fold
from waytrace.operators.tracks import ORDER_BY_TIME, steps, join_activities
from waytrace.primitives.groups import get_most_frequent

# Speeds below this range are GPS jitter while stationary; speeds above it are position errors.
_MOVING_KMH = (1.5, 1100.0)
_SPEED_MARKS_KMH = (7, 12, 19, 27, 36, 46, 58, 75, 100, 200)

FEATURES = [
    "mean_log_speed",
    "log_speed_variance",
    "cruising_log_speed",
    "moving_share",
    "metres",
    *[f"share_above_{kmh}" for kmh in _SPEED_MARKS_KMH],
]


def examples(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the mode, ``fold`` and ``FEATURES`` of each activity with at least two valid points.

    All sums are over integers, so the features do not depend on summation order.
    """
    is_continuous = F.col("seconds").between(1, GAP_SECONDS - 1)
    is_moving = is_continuous & F.col("kmh").between(*_MOVING_KMH)
    log_speed = F.col("log_speed")
    metres = F.col("step_metres")

    def average_per_moving_step(total: Column) -> Column:
        return F.try_divide(total, F.count(log_speed))

    mean = average_per_moving_step(F.sum(log_speed))
    feature_exprs = [
        mean,
        average_per_moving_step(F.sum(log_speed * log_speed)) - mean * mean,
        F.try_divide(F.sum(log_speed * metres), F.sum(metres)),
        F.try_divide(F.count(log_speed), F.count_if(is_continuous)),
        F.sum(metres),
        *[
            average_per_moving_step(F.count_if(is_moving & (F.col("kmh") > kmh)))
            for kmh in _SPEED_MARKS_KMH
        ],
    ]
    features = (
        steps(points, ORDER_BY_TIME)
        .withColumn("kmh", speed_kmh("km", "seconds"))
        .withColumn("log_speed", F.when(is_moving, F.floor(100 * F.log("kmh"))))
        .withColumn("step_metres", F.when(is_moving, F.floor(1000 * F.col("km"))))
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("n_points"),
            F.min("date_time").alias("first_time"),
            *[
                expr.alias(name)
                for expr, name in zip(feature_exprs, FEATURES, strict=True)
            ],
        )
        .where(F.col("n_points") >= 2)
        .fillna(0, FEATURES)
    )
    fold = F.when(F.isnull(MODE), UNLABELED).otherwise(training.fold("first_time"))
    labelled = join_activities(features, activities, mode())
    return labelled.select("activity_id", fold.alias("fold"), MODE, *FEATURES)


def fit(examples_df: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> PipelineModel | None:
    """Fit on up to roughly ``max_rows`` training examples, or return ``None`` if there are none."""
    train_df = training.bounded_sample(
        examples_df.where(in_fold(TRAIN)), ["activity_id"], max_rows
    )
    modes = training.modes_of(train_df)
    if not modes:
        return None
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(modes), 2)}}
    label = (F.array_position(F.lit(modes), F.col(MODE)) - 1.0).alias(
        "label", metadata=label_metadata
    )
    train_df = train_df.select("activity_id", label, *FEATURES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        numTrees=24, maxDepth=9, maxBins=64, minInstancesPerNode=2, seed=training.SEED
    ).fit(
        assembler.transform(
            training.in_fixed_order(train_df, ["activity_id"], train_df.count())
        )
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_mode", labels=modes
    )
    return PipelineModel([assembler, forest, label_decoder])


def predict(model: PipelineModel | None, examples_df: DataFrame) -> DataFrame:
    """Return ``activity_id, fold, actual_mode, predicted_mode`` for each row from ``examples``."""
    null_mode = F.lit(None).cast("string")
    predictions = (
        model.transform(examples_df)
        if model
        else examples_df.withColumn("predicted_mode", null_mode)
    )
    return predictions.selectExpr(
        "activity_id", "fold", f"{MODE} AS actual_mode", "predicted_mode"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    (majority_mode,) = get_most_frequent(
        predictions.where(in_fold(TRAIN)), [], "actual_mode"
    ).first()
    actual = F.col("actual_mode")
    return predictions.where(in_fold(TEST)).agg(
        F.count("*").alias("n_test"),
        training.share(actual == F.col("predicted_mode")).alias("accuracy"),
        training.share(actual == F.lit(majority_mode)).alias("baseline_accuracy"),
    )
