"""Operators on the footage store's file listing: inventory, missing recordings and announcement messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import (
    FOOTAGE_ROOT,
    FRAME_RATE,
    PERIODS,
    READY_STATUS,
    TOPIC_SUFFIX,
)
from lanewise.functions import naming
from lanewise.functions.numbers import is_finite
from lanewise.operators.calendar import expected_videos, get_date_range


def fps_or_default() -> Column:
    """Return `fps`, falling back to the nominal frame rate if the header value is missing or invalid."""
    return F.when(is_finite("fps") & (F.col("fps") > 0), F.col("fps")).otherwise(
        float(FRAME_RATE)
    )


def build_announcements(
    recordings: DataFrame, root: str = FOOTAGE_ROOT, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Build the topic and six message fields for each recording in `periods` that has a valid path."""
    return (
        recordings.withColumns(naming.parse_recording_path(root))
        .filter(F.col("period").isin(*periods) & naming.parse_day("date").isNotNull())
        .select(
            F.concat("camera", F.lit(TOPIC_SUFFIX)).alias("topic"),
            F.col("path").alias("video_path"),
            "period",
            naming.first_segment("camera").alias("camera"),
            "date",
            F.concat_ws(" ", "date", naming.first_segment("period")).alias("timestamp"),
            F.lit(READY_STATUS).alias("status"),
        )
    )


def day_folders(recordings: DataFrame, root: str = FOOTAGE_ROOT) -> DataFrame:
    """Return the non-empty (camera, date) folders; date is null for files outside day folders."""
    folders = recordings.withColumns(naming.parse_folder_path(root)).select(
        "camera", "date"
    )
    return folders.filter(F.col("camera").isNotNull()).distinct()


def missing_recordings(
    recordings: DataFrame,
    cameras: DataFrame,
    dates: Sequence[str] | None = None,
    root: str = FOOTAGE_ROOT,
    periods: Sequence[str] = PERIODS,
) -> DataFrame:
    """Return expected recordings that are missing, with reason `no_folder` or `no_file`.

    `dates` defaults to the range from the first to the last day folder in the store.
    """
    folders = day_folders(recordings, root)
    return (
        expected_videos(cameras, dates or get_date_range(folders), periods)
        .withColumn("expected_path", naming.recording_path(root))
        .join(
            recordings.select(F.col("path").alias("expected_path")),
            "expected_path",
            "left_anti",
        )
        .join(
            folders.withColumn("reason", F.lit("no_file")), ["camera", "date"], "left"
        )
        .select(
            "camera",
            "date",
            "period",
            "expected_path",
            F.coalesce("reason", F.lit("no_folder")).alias("reason"),
        )
    )


def build_inventory(
    recordings: DataFrame, cameras: DataFrame, root: str = FOOTAGE_ROOT
) -> DataFrame:
    """Aggregate file count, size and duration per camera and date; invalid paths are grouped under null keys."""
    is_valid_path = naming.is_period("period") & naming.parse_day("date").isNotNull()
    totals = (
        recordings.withColumns(naming.parse_recording_path(root))
        .groupBy(
            *(
                F.when(is_valid_path, F.col(name)).alias(name)
                for name in ("camera", "date")
            )
        )
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.coalesce(
                F.sum(F.col("frame_total") / fps_or_default()), F.lit(0.0)
            ).alias("footage_seconds"),
        )
    )
    return totals.join(cameras, "camera", "left").select(
        "camera",
        "date",
        F.col("topic").isNotNull().alias("expected"),
        *totals.columns[2:]
    )
