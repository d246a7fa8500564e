"""Streaming jobs. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.conventions import FRAME_KEY
from lanewise.functions.numbers import is_number
from lanewise.plans.box_sources import tracker_box_source
from lanewise.schemas import MOTION
from lanewise.sources.datasets import read_table, read_tables, stream_table
from lanewise.sources.lake import Lake
from lanewise.sources.storage import new_temp_path
from lanewise.streaming import announcements, frames, summary


def _log_and_cameras(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "manifest_log"), read_table(
        spark, data_dir, "cameras"
    )


def tail_manifest_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the subscribed topics for monitoring, decoded where possible."""
    return announcements.tail_topics(
        *_log_and_cameras(spark, data_dir), new_temp_path(spark, "tail")
    )


def stream_manifest_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each ready video exactly once, regardless of duplicate announcements or job restarts."""
    return announcements.take_in_manifest(
        *_log_and_cameras(spark, data_dir), new_temp_path(spark, "intake")
    )


def stream_preprocess_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each video's detections on first announcement and return its row, frame and track counts."""
    lake = Lake.scratch(spark, "arrivals")
    source = tracker_box_source(
        *read_tables(spark, data_dir, "tracker_frames", "object_classes")
    )
    announcements.preprocess_on_arrival(
        lake, *_log_and_cameras(spark, data_dir), source
    )
    return (
        lake.detections.read()
        .groupBy("camera", "date", "period")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("frame_id").alias("frame_count"),
            F.count_if(F.isnan("track_id")).alias("untracked_rows"),
            F.count_distinct(F.when(is_number("track_id"), F.col("track_id"))).alias(
                "track_count"
            ),
            F.count_if(F.col("class_name").isNull()).alias("unnamed_rows"),
        )
    )


def stream_processing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each video's latency from announcement to first frame and report videos still pending."""
    records, cameras = _log_and_cameras(spark, data_dir)
    processed = stream_table(spark, data_dir, "nested_frames")
    return announcements.processing_delay(
        records, processed, cameras, new_temp_path(spark, "delay")
    )


def stream_track_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute displacement and velocity per box, handling late and duplicate frames."""
    boxes = frames.track_motion(
        stream_table(spark, data_dir, "nested_frames"), new_temp_path(spark, "motion")
    )
    return boxes.select(*FRAME_KEY, "box_no", "track_id", "class_name", *MOTION.names)


def stream_track_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise tracks into visits. A track id that reappears after a gap starts a new visit."""
    return frames.track_visits(
        stream_table(spark, data_dir, "nested_frames"), new_temp_path(spark, "visits")
    )


def stream_tracking_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames, boxes and tracking failures per camera in five-minute processing-time windows."""
    return frames.tracking_health(
        stream_table(spark, data_dir, "nested_frames"), new_temp_path(spark, "health")
    )


def stream_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the traffic summary as detections arrive, deduplicating redelivered rows."""
    return summary.traffic_summary(
        stream_table(spark, data_dir, "detections"), new_temp_path(spark, "summary")
    )
