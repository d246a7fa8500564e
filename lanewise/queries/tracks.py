"""Queries for object tracking and track-based analysis of traffic and detector quality."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.conventions import CORNER_COLUMNS, FRAME_KEY
from lanewise.operators import (
    classes,
    events,
    scene,
    smoothing,
    stitching,
    suppression,
    tracking,
    tracks,
)
from lanewise.operators.frames import distinct_frames, flatten_frames
from lanewise.sources.datasets import read_table, read_tables
from lanewise.vision.trackers import OverlapTracker, PredictiveTracker


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_frames(
        distinct_frames(read_table(spark, data_dir, "nested_frames").drop("timestamp"))
    )


def assign_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new track ids to the nested frames' boxes based on overlap between consecutive frames."""
    boxes = _boxes(spark, data_dir).select(*FRAME_KEY, "box_no", *CORNER_COLUMNS)
    return tracking.assign_tracks(boxes, OverlapTracker()).drop(*CORNER_COLUMNS)


def predictive_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested frames' boxes with track ids that persist through occlusions and low-confidence detections."""
    return tracking.assign_tracks(_boxes(spark, data_dir), PredictiveTracker())


def tracking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-video agreement between the predictive tracker and the stored track ids as a cross-check."""
    return tracking.measure_track_agreement(predictive_tracking(spark, data_dir))


def suppress_duplicate_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate boxes on the same object and identify the box that each one duplicates."""
    return suppression.suppress_duplicates(read_table(spark, data_dir, "nested_frames"))


def stitch_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to an object, linking track fragments split by occlusions."""
    return stitching.stitch_tracks(read_table(spark, data_dir, "detections"))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each track's positions to reduce jitter."""
    return smoothing.smooth_positions(read_table(spark, data_dir, "detections"))


def fill_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the positions of tracked objects across short detection gaps."""
    return tracks.fill_gaps(read_table(spark, data_dir, "detections"))


def track_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track with its time span, distance travelled and most likely class."""
    return tracks.summarise_tracks(read_table(spark, data_dir, "detections"))


def clock_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and maximum speed per video in pixels per second, using actual frame rates and gaps."""
    return tracks.clock_speeds(
        *read_tables(spark, data_dir, "detections", "recordings")
    )


def minute_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new tracks per video and minute."""
    return events.minute_flow(read_table(spark, data_dir, "detections"))


def line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicles crossing the frame's centre line by direction, with the headway between them."""
    return events.line_crossings(read_table(spark, data_dir, "detections"))


def stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, position and duration of each stop by a tracked object."""
    return events.stops(read_table(spark, data_dir, "detections"))


def crowding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with high object counts in each video, which an hourly score would hide."""
    return events.crowding_episodes(read_table(spark, data_dir, "detections"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tracks that stay very close, indicating possible near misses or double counts."""
    return events.close_encounters(read_table(spark, data_dir, "detections"))


def wrong_way_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that cross the frame against the dominant direction of their lane."""
    return scene.wrong_way_tracks(read_table(spark, data_dir, "detections"))


def origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise turning movements per camera by entry and exit location, with travel times."""
    return scene.origin_destination(read_table(spark, data_dir, "detections"))


def occupancy_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of object occupancy and speed for each camera."""
    return scene.occupancy_heatmap(read_table(spark, data_dir, "detections"))


def class_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in a camera's daily class distribution against its other days, e.g. after it is moved."""
    return classes.class_mix_drift(read_table(spark, data_dir, "detections"))


def class_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which classes the detector confuses within a track. Each switch inflates a vehicle count."""
    return classes.class_switches(read_table(spark, data_dir, "detections"))


def confidence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes and tracks per class that would remain at higher confidence thresholds."""
    return classes.confidence_sweep(read_table(spark, data_dir, "detections"))
