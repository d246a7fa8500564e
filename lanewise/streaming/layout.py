"""Partitioning scheme for streaming state, so that a micro-batch's cost scales with its size, not with history.

Data is partitioned by date, period, camera bucket, and either frame hour or track id range. This lets
a batch prune the partitions of other camera buckets and of earlier hours in a continuous recording.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lanewise.conventions import FRAME_RATE
from lanewise.operators.sequences import block_index
from lanewise.session import task_count
from lanewise.sources import storage

SECONDS_PER_HOUR = 3600
FRAMES_PER_HOUR = SECONDS_PER_HOUR * FRAME_RATE
TRACKS_PER_RANGE = 8192
TASKS_PER_BUCKET = 2


def camera_bucket(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> Column:
    """Return the hash bucket of the `camera` column.

    By default the bucket count scales with the cluster size. It is persisted on the first run and then reused.
    """
    if not storage.list_subfolders(spark, f"{folder}/buckets"):
        storage.mark(
            spark,
            f"{folder}/buckets/{buckets or -(-task_count(spark) // TASKS_PER_BUCKET)}/chosen",
        )
    [num_buckets] = storage.list_subfolders(spark, f"{folder}/buckets")
    return F.pmod(F.xxhash64("camera"), F.lit(int(num_buckets))).cast("string")


def frame_hour() -> Column:
    """Return the hour index of `frame_id` within its video."""
    return block_index("frame_id", FRAMES_PER_HOUR)


def track_range() -> Column:
    """Return the range index of `track_id`. Ids increase over a video; non-numeric ids are treated as 0."""
    return block_index(
        F.coalesce(F.col("track_id").try_cast("long"), F.lit(0)), TRACKS_PER_RANGE
    )
