"""Models trained on tracks and on the summary history."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.plans import learning
from lanewise.sources.datasets import read_table
from lanewise.sources.lake import Lake


def route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each camera's tracks into four routes and return each track's route and distance from it."""
    return learning.train_route_clusters(
        Lake.scratch(spark, "routes"), read_table(spark, data_dir, "detections")
    )


def class_from_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict classes from box size and speed for unlabelled tracks and a 20% holdout set."""
    return learning.train_classifier(
        Lake.scratch(spark, "classes"), read_table(spark, data_dir, "detections")
    )


def forecast_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last week of history and return predictions, actuals and a baseline."""
    return learning.backtest_forecast(
        Lake.scratch(spark, "forecast"), read_table(spark, data_dir, "summary_history")
    )
