"""Queries for recordings, announcement messages and the manifest."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import footage, manifest
from lanewise.plans import intake
from lanewise.plans.journal import now
from lanewise.schemas import MESSAGE
from lanewise.sources.datasets import read_table, read_tables
from lanewise.sources.lake import Lake


def announce_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message for each recording in the analysed periods and return the decoded messages."""
    lake = Lake.scratch(spark, "announce")
    intake.announce(lake, read_table(spark, data_dir, "recordings"))
    return manifest.decode_records(lake.log.read()).select("topic", *MESSAGE.names)


def manifest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return today's snapshot of the distinct videos announced as ready by subscribed cameras."""
    records, cameras = read_tables(spark, data_dir, "manifest_log", "cameras")
    return intake.snapshot_manifest(
        Lake.scratch(spark, "snapshot"), records, cameras, now().date()
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log record's outcome: accepted into the manifest, or quarantined with a reason."""
    records, cameras = read_tables(spark, data_dir, "manifest_log", "cameras")
    outcomes = intake.ingest_messages(Lake.scratch(spark, "triage"), records, cameras)
    return outcomes.select(*manifest.RECORD_KEY, "outcome", "video_path")


def recording_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate files, bytes and seconds of footage per camera and day, counting misnamed files separately."""
    return footage.build_inventory(
        *read_tables(spark, data_dir, "recordings", "cameras")
    )


def missing_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing recordings for registered cameras and report whether the file or the day folder is absent."""
    return footage.missing_recordings(
        *read_tables(spark, data_dir, "recordings", "cameras")
    )


def announcements_without_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find announced paths with no matching file, which the detector would fail to open."""
    return manifest.find_announcements_without_file(
        *read_tables(spark, data_dir, "manifest_log", "recordings")
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the message log, which ingestion skips silently."""
    return manifest.find_offset_gaps(read_table(spark, data_dir, "manifest_log"))


def video_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stages each video reached (file, announcement, detection, summary) and where it stalled."""
    return manifest.build_video_funnel(
        *read_tables(
            spark,
            data_dir,
            "recordings",
            "manifest_log",
            "detections",
            "summary_history",
        )
    )
