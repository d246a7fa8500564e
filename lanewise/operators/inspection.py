"""Per-video samples of boxes for spot checks after processing.

Each sample filters on a row number, so Spark applies the limit in every task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DISPLAY_COLUMNS = ("frame_id", "track_id", "class_name")


def _top_n_per_video(
    detections: DataFrame, limit: int, *order_by: Column | str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("video_id").orderBy(*order_by))
    return detections.select(
        "video_id", row_number.alias("place"), *DISPLAY_COLUMNS
    ).filter(F.col("place") <= limit)


def first_rows(detections: DataFrame, limit: int = 50, seed: int = 0) -> DataFrame:
    """Return each video's first `limit` boxes in frame order, breaking ties with a seeded hash."""
    tiebreaker = F.xxhash64(F.lit(seed), "video_id", *DISPLAY_COLUMNS)
    return _top_n_per_video(
        detections, limit, "frame_id", tiebreaker, "track_id", "class_name"
    )


def video_head_and_tail(
    detections: DataFrame, head_limit: int = 10, tail_limit: int = 20
) -> DataFrame:
    """Return boxes from each video's frame 0 (side `first`) and its final frames (side `last`)."""
    head = _top_n_per_video(
        detections.filter(F.col("frame_id") == 0), head_limit, "track_id", "class_name"
    )
    tail = _top_n_per_video(
        detections, tail_limit, F.desc("frame_id"), "track_id", "class_name"
    )
    combined = head.withColumn("side", F.lit("first")).unionByName(
        tail.withColumn("side", F.lit("last"))
    )
    return combined.select("video_id", "side", "place", *DISPLAY_COLUMNS)
