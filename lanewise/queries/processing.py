"""Queries that build the detection table from footage and tracker output, and maintain it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.conventions import (
    CORNER_COLUMNS,
    DETECTOR_BATCH_SIZE,
    FRAME_KEY,
    PARTITION_KEY,
)
from lanewise.operators import frames, motion
from lanewise.operators.detection import METRICS_SCHEMA
from lanewise.operators.keys import null_safe_join
from lanewise.operators.sequences import block_index
from lanewise.operators.summary import count_partition_contents
from lanewise.plans import decoding, maintenance, preprocess
from lanewise.plans.box_sources import tracker_box_source
from lanewise.plans.journal import now
from lanewise.plans.nightly import NightlyRun
from lanewise.sources.datasets import read_table, read_tables
from lanewise.sources.lake import Lake
from lanewise.vision.detectors import bright_regions


def _lake_with_detections(spark: SparkSession, data_dir: str, name: str) -> Lake:
    lake = Lake.scratch(spark, name)
    detections = read_table(spark, data_dir, "detections")
    lake.detections.fed_from(detections).append(detections)
    return lake


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly pipeline for all dates, from the footage listing to the traffic summary."""
    recordings, cameras = read_tables(spark, data_dir, "recordings", "cameras")
    source = tracker_box_source(
        *read_tables(spark, data_dir, "tracker_frames", "object_classes")
    )
    return (
        NightlyRun(Lake.scratch(spark, "nightly"), recordings, cameras, source)
        .run()
        .drop("timestamp")
    )


def preprocess_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detection table for all announced videos, with displacement and velocity per box."""
    records, cameras = read_tables(spark, data_dir, "manifest_log", "cameras")
    source = tracker_box_source(
        *read_tables(spark, data_dir, "tracker_frames", "object_classes")
    )
    return preprocess.preprocess_videos(
        Lake.scratch(spark, "preprocess"), records, cameras, source, now()
    )


def preprocess_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detection table from raw clips by detecting bright regions, tracking them and computing motion."""
    clips, classes = read_tables(spark, data_dir, "video_clips", "object_classes")
    return preprocess.preprocess_clips(
        Lake.scratch(spark, "clips"), clips, bright_regions, classes, now()
    )


def resume_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process announced videos missing from the detection table and return each video's status."""
    records, cameras = read_tables(spark, data_dir, "manifest_log", "cameras")
    source = tracker_box_source(
        *read_tables(spark, data_dir, "tracker_frames", "object_classes")
    )
    lake = _lake_with_detections(spark, data_dir, "resume")
    return preprocess.resume_preprocessing(lake, records, cameras, source, now())


def replace_reprocessed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nested frames into the detection table and return each partition's origin and resulting counts."""
    lake = _lake_with_detections(spark, data_dir, "reload")
    origins = preprocess.load_frames(lake, read_table(spark, data_dir, "nested_frames"))
    counts = count_partition_contents(lake.detections.scan("frame_id", "track_id"))
    partitions = null_safe_join(counts, origins, PARTITION_KEY, "left").fillna(
        "kept", "origin"
    )
    return partitions.select(
        *PARTITION_KEY, "origin", "row_count", "frame_count", "track_count"
    )


def compact_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the detection table and return per-partition statistics."""
    return maintenance.compact(
        Lake.scratch(spark, "compact"), read_table(spark, data_dir, "detections")
    )


def quarantine_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split detections into clean and quarantine tables and return the quarantined rows with reasons."""
    detections, cameras = read_tables(spark, data_dir, "detections", "cameras")
    return maintenance.quarantine(
        Lake.scratch(spark, "quarantine"), detections, cameras
    )


def detect_in_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bright-region detector on every frame of each readable clip and return the boxes."""
    clips = read_table(spark, data_dir, "video_clips")
    nested = decoding.detect_in_clips(
        Lake.scratch(spark, "detect"), clips, bright_regions, now()
    )
    return frames.flatten_frames(nested).select(*FRAME_KEY, *CORNER_COLUMNS, "conf")


def detector_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frame and box counts, timings, memory usage and clip outcome for each detector batch."""
    clips = read_table(spark, data_dir, "video_clips")
    log = decoding.log_detector_run(
        Lake.scratch(spark, "detector"), clips, bright_regions
    )
    batch_no = block_index("start", DETECTOR_BATCH_SIZE).cast("int").alias("batch_no")
    return log.select(
        "video_id",
        batch_no,
        "outcome",
        "frame_count",
        "box_count",
        *METRICS_SCHEMA.names
    )


def decode_tracker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw tracker matrices into typed boxes with class names, including untracked boxes."""
    tracker_frames, classes = read_tables(
        spark, data_dir, "tracker_frames", "object_classes"
    )
    return decoding.decode_frames(
        Lake.scratch(spark, "decode"), tracker_frames, classes, now()
    )


def tracker_frame_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, malformed and untracked frames per video to identify broken recordings."""
    return frames.frame_health(
        *read_tables(spark, data_dir, "tracker_frames", "object_classes")
    )


def track_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested frames to one row per box, with displacement and velocity along its track."""
    return motion.detections_from_frames(read_table(spark, data_dir, "nested_frames"))


def nest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored boxes into one record per frame, the format used by detectors and trackers."""
    nested = frames.nest_boxes(
        read_table(spark, data_dir, "detections").withColumnRenamed("confiance", "conf")
    )
    return nested.select(
        *FRAME_KEY, "timestamp", F.size("detections").alias("box_count"), "detections"
    )
