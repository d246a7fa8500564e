import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lanewise.operators.classifier import is_held_out, track_features
from lanewise.operators.routes import POINT_COLUMNS
from lanewise.plans import learning
from lanewise.queries import models
from lanewise.sources.datasets import read_table
from tests import building
from tests.building import DAY, make_detection, summary
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_route_clusters_are_compact_and_assign_tracks_to_nearest_centroid(
    spark, request, tables
):
    tracks_pdf = models.route_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert set(tracks_pdf.route) <= {0, 1, 2, 3}
    nearest_count = total_sum_of_squares = 0
    for _, camera_pdf in tracks_pdf.groupby("camera"):
        points = camera_pdf[list(POINT_COLUMNS)]
        assigned_distances = np.linalg.norm(
            points - points.groupby(camera_pdf.route).transform("mean"), axis=1
        )
        all_distances = np.linalg.norm(
            points.to_numpy()[:, None]
            - points.groupby(camera_pdf.route).mean().to_numpy(),
            axis=2,
        )
        np.testing.assert_allclose(camera_pdf.distance, assigned_distances, atol=1e-9)
        nearest_count += np.count_nonzero(
            assigned_distances <= all_distances.min(axis=1) + 1e-9
        )
        total_sum_of_squares += ((points - points.mean()) ** 2).to_numpy().sum()
    assert nearest_count >= 0.98 * len(tracks_pdf)
    assert (tracks_pdf.distance**2).sum() <= 0.3 * total_sum_of_squares


def test_route_clusters_are_saved_and_independent_of_partitioning(
    spark, lake, data_dir
):
    detections_df = read_table(spark, data_dir, "detections")
    tracks_df = learning.train_route_clusters(lake, detections_df)
    centroids_df = tracks_df.groupBy("camera", "route").avg(*POINT_COLUMNS)
    assert_same_rows(
        spark.read.parquet(lake.path("models", "route_centres")), centroids_df
    )
    assert_same_rows(
        learning.train_route_clusters(lake, detections_df.repartition(5)), tracks_df
    )


def test_saved_classifier_beats_majority_class_baseline_on_held_out_tracks(
    spark, lake, data_dir
):
    detections_df = read_table(spark, data_dir, "detections")
    predictions_df = learning.train_classifier(lake, detections_df)
    labelled_pdf = predictions_df.dropna(subset="label").toPandas()
    metrics = spark.read.parquet(lake.findings("class_accuracy")).first()
    assert metrics.accuracy == pytest.approx(
        (labelled_pdf.label == labelled_pdf.predicted_class).mean()
    )
    assert 1 - metrics.accuracy <= 0.6 * (1 - metrics.baseline_accuracy)

    model = PipelineModel.load(lake.path("models", "class_from_geometry"))
    rescored_df = model.transform(track_features(detections_df).where(is_held_out()))
    assert_same_rows(rescored_df.select(*predictions_df.columns), predictions_df)


def test_classifier_predicts_class_for_all_edge_case_tracks(spark, awkward_dir):
    predicted = {
        name
        for (name,) in collect_rows(
            models.class_from_geometry(spark, awkward_dir), "predicted_class"
        )
    }
    assert predicted and None not in predicted


@pytest.mark.parametrize(
    ("training", "predicted"),
    [
        ([], None),
        ([make_detection(class_name="")], ""),
        ([make_detection(class_name="van")], "van"),
    ],
    ids=["nothing", "empty label", "one track"],
)
def test_classifier_handles_empty_or_minimal_training_data(
    spark, lake, training, predicted
):
    detections_df = building.table(
        spark, "detections", [*training, make_detection(track_id=5.0, class_name="bus")]
    )
    assert collect_rows(
        learning.train_classifier(lake, detections_df), "label", "predicted_class"
    ) == [("bus", predicted)]


def test_forecast_beats_previous_week_baseline(spark, lake, large_data_dir):
    backtest_pdf = learning.backtest_forecast(
        lake, read_table(spark, large_data_dir, "summary_history")
    ).toPandas()
    errors = spark.read.parquet(lake.findings("forecast_errors")).first()
    assert (backtest_pdf.forecast >= 0).all()
    assert errors.forecast_error == pytest.approx(
        (backtest_pdf.forecast - backtest_pdf.actual).abs().mean()
    )
    assert errors.forecast_error <= 0.9 * errors.baseline_error


def test_forecast_excludes_test_week_from_training(spark, lake):
    def get_past_date(days_ago):
        return (DAY - datetime.timedelta(days_ago)).strftime("%d-%m-%Y")

    rows = [
        summary(date=get_past_date(days_ago), vehicle_count=count)
        for days_ago, count in [(0, 900), (3, 800), (7, 10), (14, 10)]
    ]
    rows += [
        summary(date=get_past_date(21), vehicle_count=40),
        summary("new"),
        summary(None),
        summary(date="31-04-2026"),
    ]
    backtest_df = learning.backtest_forecast(
        lake, building.table(spark, "summary_history", rows)
    )
    assert_same_rows(
        backtest_df.select("actual", "baseline", "forecast"),
        [(900, 10, 10), (800, 20, 10)],
    )
    assert (
        spark.read.parquet(lake.path("models", "vehicle_counts"))
        .agg(F.max("forecast"))
        .first()[0]
        == 10
    )
