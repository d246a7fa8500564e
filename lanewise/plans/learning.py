"""Jobs that train a model, save it under models/ and report its evaluation metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import TRACK_KEY
from lanewise.operators import classifier, forecast, history, routes
from lanewise.sources.lake import Lake
from lanewise.sources.storage import materialise, save

log = logging.getLogger(__name__)


def train_route_clusters(
    lake: Lake, detections: DataFrame, route_count: int = 4, seed: int = 0
) -> DataFrame:
    """Save each camera's route centroids, and return the tracks with their assigned routes."""
    tracks, centroids = routes.cluster_routes(
        routes.route_points(detections), route_count, seed
    )
    save(centroids, lake.path("models", "route_centres"))
    return tracks


def train_classifier(lake: Lake, detections: DataFrame) -> DataFrame:
    """Train and save the geometry classifier, and return its predictions for the held-out tracks."""
    tracks = materialise(classifier.track_features(detections))
    training = tracks.filter(~classifier.is_held_out())
    held_out = tracks.filter(classifier.is_held_out())
    if training.isEmpty():
        log.warning("There are no labelled tracks to learn from.")
        return held_out.select(
            *TRACK_KEY, "label", F.lit(None).cast("string").alias("predicted_class")
        )

    model = classifier.fit_classifier(training)
    model.write().overwrite().save(lake.path("models", "class_from_geometry"))
    predictions = model.transform(held_out).select(
        *TRACK_KEY, "label", "predicted_class"
    )
    majority_class = model.stages[-1].getLabels()[0]
    scores = save(
        classifier.accuracy(predictions, majority_class),
        lake.findings("class_accuracy"),
    )
    log.info("Held-out classes: %s", scores.first().asDict())
    return predictions


def backtest_forecast(lake: Lake, summaries: DataFrame) -> DataFrame:
    """Train and save the forecast model with the last week held out, then evaluate it on that week."""
    counts = materialise(history.hourly_counts(summaries))
    last_day = counts.agg(F.max("day")).first()[0]
    is_held_out = F.col("day") > F.date_sub(F.lit(last_day).cast("date"), 7)
    training = counts.filter(~is_held_out)

    model = save(forecast.fit_forecast(training), lake.path("models", "vehicle_counts"))
    comparison = materialise(
        forecast.compare_with_baseline(counts.filter(is_held_out), training, model)
    )
    log.info(
        "Held-out week: %s",
        save(
            forecast.mean_absolute_errors(comparison), lake.findings("forecast_errors")
        )
        .first()
        .asDict(),
    )
    return comparison
