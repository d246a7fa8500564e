"""Predict an object's class using only the size and speed of its bounding boxes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import CORNER_COLUMNS, IMAGE_SIZE, TRACK_KEY
from lanewise.functions.geometry import stored_speed
from lanewise.operators.tracks import aggregate_by_track, tracked_boxes

FEATURES = ["log_width", "log_height", "log_speed"]

# The stored speed imputed for tracks that never move.
TYPICAL_SPEED = 0.3


def track_features(detections: DataFrame) -> DataFrame:
    """Return one row per track with FEATURES and `label`, its most frequent class.

    Sizes come from boxes not clipped by the image border, if the track has any, and speed from the
    boxes in which it moves. The log transform makes the features roughly normal within each class.
    """
    x_min, y_min, x_max, y_max = (F.col(name).cast("double") for name in CORNER_COLUMNS)
    is_unclipped = (F.least(x_min, y_min) > 0) & (F.greatest(x_max, y_max) < IMAGE_SIZE)
    log_sizes = {
        "width": F.log1p(F.abs(x_max - x_min)),
        "height": F.log1p(F.abs(y_max - y_min)),
    }
    unclipped_log_sizes = {
        f"uncut_{dim}": F.when(is_unclipped, size) for dim, size in log_sizes.items()
    }
    speed = F.when(stored_speed() > 0, F.least(stored_speed(), F.lit(IMAGE_SIZE)))
    return aggregate_by_track(
        tracked_boxes(detections), **log_sizes, **unclipped_log_sizes, speed=speed
    ).select(
        *TRACK_KEY,
        F.col("class_name").alias("label"),
        *(F.coalesce(f"uncut_{dim}", dim).alias(f"log_{dim}") for dim in log_sizes),
        F.log(F.coalesce("speed", F.lit(TYPICAL_SPEED))).alias("log_speed"),
    )


def is_held_out() -> Column:
    """Flag tracks excluded from training: every fifth track, reserved for testing, and all unlabelled tracks."""
    return F.col("label").isNull() | (F.col("track_id") % 5 == 0)


def fit_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a Gaussian naive Bayes model, which is deterministic and needs a single aggregation over the tracks."""
    label_indexer = StringIndexer(
        inputCol="label", outputCol="class_no", stringOrderType="frequencyDesc"
    ).fit(train_df)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        NaiveBayes(labelCol="class_no", modelType="gaussian"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_class",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def accuracy(predictions: DataFrame, baseline_class: str) -> DataFrame:
    """Compute accuracy on labelled tracks for the model and for a baseline that always predicts `baseline_class`."""
    return predictions.agg(
        F.count("label").alias("labelled_tracks"),
        F.avg((F.col("label") == F.col("predicted_class")).cast("int")).alias(
            "accuracy"
        ),
        F.avg((F.col("label") == baseline_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
