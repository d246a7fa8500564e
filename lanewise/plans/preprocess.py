"""Jobs that populate the detection table."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import PARTITION_KEY, TRACK_KEY
from lanewise.functions import naming
from lanewise.operators import manifest, motion
from lanewise.operators.checks import count_partition_rows
from lanewise.operators.frames import repartition_by_block
from lanewise.operators.keys import null_safe_join
from lanewise.plans.box_sources import BoxSource, clip_box_source
from lanewise.plans.intake import snapshot_manifest
from lanewise.sources.lake import Lake
from lanewise.sources.storage import (
    materialise,
    released_stashes,
    save,
    save_and_warn,
    materialise_as_table,
)
from lanewise.vision.detectors import Detector


def store_videos(
    lake: Lake, videos: DataFrame, source: BoxSource, run_time: datetime.datetime
) -> None:
    """Write boxes with motion columns for the materialised `videos`, overwriting only their partitions."""
    with released_stashes(lake.spark):
        _store_boxes(lake, source(lake, videos).boxes, run_time)


def _store_boxes(lake: Lake, boxes: DataFrame, run_time: datetime.datetime) -> None:
    with_motion = motion.with_motion(
        boxes, [name for name in (*PARTITION_KEY, *TRACK_KEY) if name in boxes.columns]
    )
    with_metadata = with_motion.withColumns(
        {"video_id": naming.video_id(), "timestamp": naming.format_iso_time(run_time)}
    )
    lake.detections.replace_partitions(motion.as_detections(with_metadata))


def preprocess_videos(
    lake: Lake,
    records: DataFrame,
    cameras: DataFrame,
    source: BoxSource,
    run_time: datetime.datetime,
    day: datetime.date | None = None,
) -> DataFrame:
    """Process the announced videos for one day or all days, and return the rows written.

    Writes the manifest snapshot first, and returns early if it is empty.
    """
    snapshot = snapshot_manifest(lake, records, cameras, day or run_time.date())
    if snapshot.isEmpty():
        return lake.detections.read([])
    videos = manifest.get_distinct_videos(
        snapshot.filter(F.col("date") == naming.format_folder_date(day))
        if day
        else snapshot
    )
    return process_videos(lake, materialise(videos), source, run_time, day)


def preprocess_clips(
    lake: Lake,
    clips: DataFrame,
    detector: Detector,
    classes: DataFrame,
    run_time: datetime.datetime,
) -> DataFrame:
    """Write detections for decoded clips to the partitions parsed from their ids, and return the rows written.

    Every clip is either stored or reported as having an invalid id, a flagged detector outcome or no boxes.
    """
    parsed_ids = materialise(
        clips.select("video_id").withColumns(naming.parse_video_id())
    )
    invalid_ids = parsed_ids.filter(F.col("period").isNull()).select("video_id")
    save_and_warn(
        invalid_ids,
        lake.findings("misnamed_clips"),
        "clips have an id that names no partition",
    )
    videos = parsed_ids.filter(F.col("period").isNotNull())
    return process_videos(
        lake, videos, clip_box_source(clips, detector, classes), run_time
    )


def process_videos(
    lake: Lake,
    videos: DataFrame,
    source: BoxSource,
    run_time: datetime.datetime,
    day: datetime.date | None = None,
) -> DataFrame:
    """Write and return the videos' detections, report row counts per video, and warn about videos with no rows."""
    store_videos(lake, videos, source, run_time)
    written = lake.detections.read_around(videos.select("date")).filter(
        F.col("timestamp") == naming.format_iso_time(run_time)
    )
    video_counts = videos.join(
        count_partition_rows(written), list(PARTITION_KEY), "left"
    ).fillna(0, "row_count")
    _report_row_counts(lake, video_counts, day)
    return written


def _report_row_counts(
    lake: Lake, videos: DataFrame, day: datetime.date | None = None
) -> DataFrame:
    saved = save(videos, lake.findings("rows_per_video", day))
    without_boxes = saved.filter(F.col("row_count") == 0)
    save_and_warn(
        without_boxes,
        lake.findings("videos_without_boxes", day),
        "videos gave no boxes",
    )
    return saved


def resume_preprocessing(
    lake: Lake,
    records: DataFrame,
    cameras: DataFrame,
    source: BoxSource,
    run_time: datetime.datetime,
) -> DataFrame:
    """Process only the announced videos that are not stored yet; return every video's state and stored row count.

    The state is done, processed, no_detections (frames without boxes) or no_output (no frames).
    Partition writes are atomic, so the job can be interrupted and rerun any number of times.
    """
    announced = materialise(
        manifest.get_distinct_videos(manifest.build_manifest(records, cameras))
    )

    def with_stored_row_count(
        videos: DataFrame, videos_to_count: DataFrame, count_column: str
    ) -> DataFrame:
        partition_counts = lake.detections.sizes_around(videos_to_count.select("date"))
        return videos.join(
            partition_counts.withColumnRenamed("row_count", count_column),
            list(PARTITION_KEY),
            "left",
        )

    with released_stashes(lake.spark):
        videos = materialise_as_table(
            with_stored_row_count(announced, announced, "rows_before"), "videos"
        )
        pending = videos.filter(F.col("rows_before").isNull())
        source_output = source(lake, pending)
        _store_boxes(lake, source_output.boxes, run_time)
        state = (
            F.when(F.col("rows_before").isNotNull(), "done")
            .when(F.col("rows_after").isNotNull(), "processed")
            .when(F.col("has_frames"), "no_detections")
            .otherwise("no_output")
        )
        with_frames = source_output.video_ids.withColumn("has_frames", F.lit(True))
        video_counts = with_stored_row_count(videos, pending, "rows_after").join(
            with_frames, "video_id", "left"
        )
        row_count = F.coalesce("rows_before", "rows_after", F.lit(0)).alias("row_count")
        return _report_row_counts(
            lake,
            video_counts.select(
                "camera", "date", "period", state.alias("state"), row_count
            ),
        )


def load_frames(lake: Lake, nested_frames: DataFrame) -> DataFrame:
    """Load new and reprocessed videos; return their partitions with `origin` set to "added" or "replaced"."""
    has_tracked_box = F.exists("detections", lambda box: box["track_id"].isNotNull())
    videos = (
        nested_frames.filter(has_tracked_box)
        .select("video_id")
        .distinct()
        .withColumns(naming.parse_video_id())
    )
    partitions = materialise(videos.select(*PARTITION_KEY).distinct())
    existing_counts = null_safe_join(
        partitions, lake.detections.sizes_around(partitions), PARTITION_KEY, "left"
    )
    change_type = F.when(F.col("row_count").isNull(), "added").otherwise("replaced")
    changes = materialise(
        existing_counts.select(*PARTITION_KEY, change_type.alias("origin"))
    )
    lake.detections.replace_partitions(
        motion.detections_from_frames(repartition_by_block(nested_frames))
    )
    return changes
