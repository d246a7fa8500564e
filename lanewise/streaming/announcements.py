"""Streaming jobs that consume the message log."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import FRAME_KEY, PARTITION_KEY
from lanewise.functions import naming
from lanewise.operators import manifest
from lanewise.plans.box_sources import BoxSource
from lanewise.plans.journal import now
from lanewise.plans.preprocess import store_videos
from lanewise.schemas import MANIFEST
from lanewise.sources.lake import Lake
from lanewise.sources.storage import save
from lanewise.streaming import runner
from lanewise.streaming.repeats import deduplicate, deduplicate_locally


def _first_announcements(
    records: DataFrame, cameras: DataFrame, dedup_key: Sequence[str]
) -> DataFrame:
    ready = manifest.ready_messages(records).select("topic", *MANIFEST.names)
    return (
        manifest.filter_subscribed(deduplicate_locally(ready, ready.columns), cameras)
        .drop("topic")
        .dropDuplicates(list(dedup_key))
    )


def tail_topics(
    records: DataFrame,
    cameras: DataFrame,
    folder: str,
    every: str | None = None,
    watch: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Decode incoming records from subscribed topics, append them to a table and pass them to the `watch` callback."""
    decoded = manifest.decode_records(manifest.filter_subscribed(records, cameras))
    return runner.append_with_callback(decoded, folder, watch, every)


def take_in_manifest(
    records: DataFrame, cameras: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append ready videos to the manifest table, deduplicating repeated announcements."""
    return runner.append_to_table(
        _first_announcements(records, cameras, MANIFEST.names), folder, every
    )


def preprocess_on_arrival(
    lake: Lake,
    records: DataFrame,
    cameras: DataFrame,
    source: BoxSource,
    every: str | None = None,
) -> None:
    """Add each video's partition to the detection table when the video is first announced.

    Videos already in the table are skipped, including when a micro-batch is replayed after a restart.
    """
    folder = lake.path("streams", "preprocess")

    def process_batch(announcements: DataFrame, _: int) -> None:
        videos = manifest.get_distinct_videos(announcements)
        existing_partitions = (
            lake.detections.read_around(videos).select(*PARTITION_KEY).distinct()
        )
        pending = videos.join(existing_partitions, list(PARTITION_KEY), "left_anti")
        store_videos(lake, save(pending, f"{folder}/pending"), source, now())

    runner.for_each_batch(
        _first_announcements(records, cameras, PARTITION_KEY),
        folder,
        process_batch,
        every,
    )


def processing_delay(
    records: DataFrame,
    frames: DataFrame,
    cameras: DataFrame,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of announced videos with their frame time range and the delay until the first frame.

    Both streams are unioned and aggregated per video, so they can arrive in either order and no rows
    are buffered for a stream-stream join.
    """
    ready = (
        manifest.ready_messages(records)
        .select("topic", naming.video_id().alias("video_id"), "logged_at")
        .dropna()
    )
    announcements = manifest.filter_subscribed(
        deduplicate_locally(ready, ["topic", "video_id"], least="logged_at"), cameras
    )
    frame_times = frames.select(
        *FRAME_KEY, naming.parse_iso_time("timestamp").alias("frame_at")
    )
    unique_frames = deduplicate(frame_times.dropna(), FRAME_KEY)
    wait_seconds = (
        F.unix_micros("first_frame_at") - F.unix_micros("announced_at")
    ) / 1e6
    videos = (
        announcements.unionByName(unique_frames, allowMissingColumns=True)
        .groupBy("video_id")
        .agg(
            F.min("logged_at").alias("announced_at"),
            F.min("frame_at").alias("first_frame_at"),
            F.max("frame_at").alias("last_frame_at"),
            F.count("frame_at").alias("frame_count"),
        )
        .filter(F.col("announced_at").isNotNull())
        .withColumns(
            {
                "wait_seconds": wait_seconds,
                "day": naming.parse_day(naming.parse_video_id()["date"]).cast("string"),
            }
        )
    )
    return runner.upsert_to_table(videos, folder, ["video_id"], "day", every).drop(
        "day"
    )
