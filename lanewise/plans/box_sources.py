"""Bounding box sources for video preprocessing."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY
from lanewise.operators.detection import COMPLETE, CUT_OFF
from lanewise.operators.frames import (
    decode_boxes,
    distinct_frames,
    has_skewed_block,
    has_known_width,
)
from lanewise.operators.lookups import join_lookup
from lanewise.operators.suppression import MAX_IOU
from lanewise.plans.decoding import (
    DEFAULT_TRACKER,
    DetectorRun,
    run_on_clips,
    run_on_recordings,
    track_objects,
)
from lanewise.sources.lake import Lake
from lanewise.vision.detectors import Detector
from lanewise.vision.trackers import Tracker
from lanewise.vision.video import VideoReader


class BoxSourceResult(NamedTuple):
    """Boxes with date, camera, period, frame_id, box_no and the fields of BOX; the ids of the videos with frames.

    Boxes that were dealt out by video_id and `_block` keep both, so that motion is added without another shuffle.
    """

    boxes: DataFrame
    video_ids: DataFrame


# Takes the lake (for reporting) and materialised rows of (date, camera, period, video_id, video_path).
BoxSource = Callable[[Lake, DataFrame], BoxSourceResult]


def tracker_box_source(tracker_frames: DataFrame, classes: DataFrame) -> BoxSource:
    """Create a box source from the stored raw output of an external detector and tracker."""

    def load_boxes(lake: Lake, videos: DataFrame) -> BoxSourceResult:
        # Heavy duplication would skew a block's task, so in that case let the deduplication shuffle run first.
        by_block = not has_skewed_block(tracker_frames)
        frames = distinct_frames(
            _with_partition_columns(
                tracker_frames.filter(has_known_width()), videos, by_block
            )
        )
        return BoxSourceResult(
            decode_boxes(frames, classes), tracker_frames.select("video_id").distinct()
        )

    return load_boxes


def detector_output(
    reader: VideoReader,
    detector: Detector,
    classes: DataFrame,
    tracker: Tracker = DEFAULT_TRACKER,
    keep_cut_off: bool = False,
) -> BoxSource:
    """Create a box source that decodes each video file, then detects and tracks objects.

    A failed video is reported and yields no boxes, so it is never marked as processed. Unless `keep_cut_off`
    is set, the same applies to a truncated video (shorter than its header declares), as it may still be uploading.
    """

    def load_boxes(lake: Lake, videos: DataFrame) -> BoxSourceResult:
        run = run_on_recordings(lake, videos, reader, detector, MAX_IOU)
        return _track_accepted_videos(
            run,
            [COMPLETE, CUT_OFF] if keep_cut_off else [COMPLETE],
            videos,
            classes,
            tracker,
        )

    return load_boxes


def clip_box_source(
    clips: DataFrame,
    detector: Detector,
    classes: DataFrame,
    tracker: Tracker = DEFAULT_TRACKER,
) -> BoxSource:
    """Create a box source that detects and tracks objects in the complete frames of already decoded clips."""

    def load_boxes(lake: Lake, videos: DataFrame) -> BoxSourceResult:
        run = run_on_clips(
            lake, clips.join(videos, "video_id", "left_semi"), detector, MAX_IOU
        )
        return _track_accepted_videos(
            run, [COMPLETE, CUT_OFF], videos, classes, tracker
        )

    return load_boxes


def _track_accepted_videos(
    run: DetectorRun,
    accepted_outcomes: Collection[str],
    videos: DataFrame,
    classes: DataFrame,
    tracker: Tracker,
) -> BoxSourceResult:
    video_ids = run.outcomes.filter(F.col("outcome").isin(*accepted_outcomes)).select(
        "video_id"
    )
    boxes = track_objects(run.raw_frames, classes, tracker)
    return BoxSourceResult(
        _with_partition_columns(boxes, videos.join(video_ids, "video_id", "left_semi")),
        video_ids,
    )


def _with_partition_columns(
    df: DataFrame, videos: DataFrame, by_block: bool = False
) -> DataFrame:
    """Add partition columns with an inner join to `videos`. Keep video_id only when repartitioning `by_block`."""
    joined = join_lookup(
        df,
        videos.select("video_id", *PARTITION_KEY),
        ["video_id"],
        "frame_id",
        "inner",
        by_block,
    )
    return joined if by_block else joined.drop("video_id")
