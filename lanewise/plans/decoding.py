"""Jobs that convert video frames and raw matrices into bounding boxes and report skipped input."""

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.naming import format_iso_time
from lanewise.operators import detection, frames
from lanewise.operators.lookups import join_lookup
from lanewise.operators.suppression import MAX_IOU
from lanewise.operators.tracking import assign_tracks
from lanewise.plans.journal import now
from lanewise.session import defaults
from lanewise.sources.lake import Lake
from lanewise.sources.storage import (
    released_stashes,
    save,
    save_and_warn,
    materialise_as_table,
)
from lanewise.vision.detectors import Detector
from lanewise.vision.trackers import PredictiveTracker, Tracker
from lanewise.vision.video import VideoReader

DEFAULT_TRACKER = PredictiveTracker()


class DetectorRun(NamedTuple):
    """Result of a detector run: raw detections, per-video outcomes and the saved log (one row per batch)."""

    raw_frames: DataFrame
    outcomes: DataFrame
    log: DataFrame


def run_on_clips(
    lake: Lake, clips: DataFrame, detector: Detector, max_iou: float | None = None
) -> DetectorRun:
    """Run the detector on decoded clips, log its batches, and report incomplete or empty clips."""
    with defaults(lake.spark, detection.CLIP_READ_CONF):
        batches = materialise_as_table(
            detection.detect_in_clips(clips, detector, max_iou), "batches"
        )
        return _write_detector_log(
            lake, batches, detection.clip_outcomes(clips, batches)
        )


def run_on_recordings(
    lake: Lake,
    videos: DataFrame,
    reader: VideoReader,
    detector: Detector,
    max_iou: float | None = None,
) -> DetectorRun:
    """Like `run_on_clips`, but take (video_id, video_path) rows and decode the files on the executors."""
    headers = materialise_as_table(
        detection.with_frame_total(videos.select("video_id", "video_path"), reader),
        "headers",
    )
    batches = materialise_as_table(
        detection.detect_in_recordings(headers, reader, detector, max_iou), "batches"
    )
    return _write_detector_log(
        lake, batches, detection.recording_outcomes(headers, batches)
    )


def _write_detector_log(
    lake: Lake, batches: DataFrame, outcomes: DataFrame
) -> DetectorRun:
    """Write a new run partition to detector_log. A video with no batches gets one row without metrics."""
    outcomes = materialise_as_table(outcomes, "outcomes")
    statuses = outcomes.select("video_id", "outcome")
    unreadable = statuses.filter(F.col("outcome") == detection.UNREADABLE)
    entries = join_lookup(batches.drop("matrices"), statuses, ["video_id"], "start")
    entries = entries.unionByName(unreadable, allowMissingColumns=True).fillna(
        0, ["start", "frame_count", "box_count"]
    )
    log = save(entries, lake.path("detector_log", f"run={now():%Y%m%dT%H%M%S%f}"))
    flagged = outcomes.filter(
        (F.col("outcome") != detection.COMPLETE) | (F.col("boxes") == 0)
    )
    save_and_warn(
        flagged,
        lake.findings("doubtful_videos"),
        "videos are unreadable, cut off, failed or empty",
    )
    return DetectorRun(detection.raw_frames(batches), outcomes, log)


def track_objects(
    raw_frames: DataFrame, classes: DataFrame, tracker: Tracker = DEFAULT_TRACKER
) -> DataFrame:
    """Decode raw detector frames into boxes with class names and track ids (NaN if untracked)."""
    boxes = frames.decode_boxes(raw_frames, classes).drop("is_tracked")
    track_id = F.coalesce("new_track_id", F.lit(float("nan"))).cast("float")
    return (
        assign_tracks(boxes, tracker)
        .withColumn("track_id", track_id)
        .drop("new_track_id")
    )


def decode_frames(
    lake: Lake,
    tracker_frames: DataFrame,
    classes: DataFrame,
    run_time: datetime.datetime,
) -> DataFrame:
    """Write raw tracker output as nested frames and as flat boxes, and return the boxes."""
    decodable = frames.distinct_frames(tracker_frames.filter(frames.has_known_width()))
    boxes = save(frames.decode_boxes(decodable, classes), lake.path("boxes"))
    _store_nested(lake, boxes, run_time)
    dropped = frames.undecodable_frames(tracker_frames)
    save_and_warn(
        dropped, lake.findings("dropped_frames"), "frames have an unknown width"
    )
    return boxes


def detect_in_clips(
    lake: Lake,
    clips: DataFrame,
    detector: Detector,
    run_time: datetime.datetime,
    classes: DataFrame | None = None,
) -> DataFrame:
    """Run the detector on the clips, then write and return the detections as nested frames."""
    with released_stashes(lake.spark):
        boxes = frames.decode_boxes(
            run_on_clips(lake, clips, detector).raw_frames, classes
        )
        return _store_nested(lake, boxes, run_time)


def detect_and_track(
    lake: Lake,
    clips: DataFrame,
    detector: Detector,
    classes: DataFrame,
    tracker: Tracker = DEFAULT_TRACKER,
) -> DataFrame:
    """Write and return the clips' classified, tracked boxes, with overlapping duplicates suppressed."""
    with released_stashes(lake.spark):
        detector_run = run_on_clips(lake, clips, detector, MAX_IOU)
        return save(
            track_objects(detector_run.raw_frames, classes, tracker), lake.path("boxes")
        )


def log_detector_run(lake: Lake, clips: DataFrame, detector: Detector) -> DataFrame:
    """Run the detector on the clips only to collect metrics, and return the saved log."""
    with released_stashes(lake.spark):
        return run_on_clips(lake, clips, detector).log


def _store_nested(
    lake: Lake, boxes: DataFrame, run_time: datetime.datetime
) -> DataFrame:
    return save(
        frames.nest_boxes(boxes.withColumn("timestamp", format_iso_time(run_time))),
        lake.path("nested_frames"),
    )
