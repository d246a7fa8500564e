"""Reliability metrics for the detector's class predictions and confidence scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import TRACK_KEY
from lanewise.functions.numbers import is_number, snap_to_zero
from lanewise.operators.sequences import BLOCK_SIZE, with_previous

THRESHOLDS = (0.25, 0.5, 0.625, 0.75, 0.875)


def class_mix_drift(detections: DataFrame) -> DataFrame:
    """Compute, per camera and date, the top class and the class distribution's drift from the camera's other dates.

    Drift is the total variation distance. Both distributions sum to 1, so it equals the sum of the
    positive differences in class share, and classes absent on a date need no rows.
    """
    box_count = F.col("count")
    counts = (
        detections.dropna(subset=["camera", "class_name"])
        .groupBy("camera", "date", "class_name")
        .count()
    )
    camera_total, class_total, day_total = (
        F.sum(box_count).over(Window.partitionBy("camera", *keys))
        for keys in ([], ["class_name"], ["date"])
    )
    shares = counts.withColumn("camera_total", camera_total).withColumns(
        {
            "share": box_count / day_total,
            "usual": F.try_divide(
                class_total - box_count, F.col("camera_total") - day_total
            ),
        }
    )
    share_diff = F.col("share") - F.col("usual")
    return shares.groupBy("camera", "date").agg(
        F.sum(box_count).alias("box_count"),
        F.min_by("class_name", F.struct(-box_count, "class_name")).alias("top_class"),
        F.max("share").alias("top_share"),
        snap_to_zero(F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff))).alias(
            "drift"
        ),
    )


def class_switches(detections: DataFrame, block: int = BLOCK_SIZE) -> DataFrame:
    """Count class transitions between successive frames of a track."""
    confidence = F.when(is_number("confiance"), F.col("confiance"))
    sort_key = F.struct(confidence.isNull(), -confidence, "class_name")
    frame_classes = (
        detections.filter(is_number("track_id") & F.col("class_name").isNotNull())
        .groupBy("frame_id", *TRACK_KEY)
        .agg(F.min(sort_key)["class_name"].alias("class_name"))
    )
    return (
        with_previous(frame_classes, TRACK_KEY, "frame_id", ["class_name"], block=block)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.class_name").alias("from_class"),
            F.col("class_name").alias("to_class"),
        )
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct(*TRACK_KEY).alias("track_count"),
        )
        .withColumn(
            "share",
            F.col("step_count")
            / F.sum("step_count").over(Window.partitionBy("from_class")),
        )
    )


def confidence_sweep(
    detections: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Count the boxes and tracks per class that would remain at each confidence threshold."""
    threshold_by_col = {
        f"passing_{i}": threshold for i, threshold in enumerate(thresholds)
    }
    per_track = (
        detections.filter(F.col("confiance").between(0, 1))
        .groupBy("class_name", *TRACK_KEY)
        .agg(
            F.count("*").alias("boxes"),
            *(
                F.count_if(F.col("confiance") >= threshold).alias(name)
                for name, threshold in threshold_by_col.items()
            ),
        )
    )
    threshold_metrics = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.sum(name).alias("box_count"),
            (F.sum(name) / F.sum("boxes")).alias("box_share"),
            F.count_if(is_number("track_id") & (F.col(name) > 0)).alias("track_count"),
        )
        for name, threshold in threshold_by_col.items()
    ]
    per_class = per_track.groupBy("class_name").agg(
        F.array(*threshold_metrics).alias("outcomes")
    )
    return per_class.select("class_name", F.inline("outcomes"))
