"""Displacement and velocity of each box along its track."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import FRAME_RATE, TRACK_KEY
from lanewise.functions import naming
from lanewise.functions.geometry import centre, has_finite_corners, stored_centre
from lanewise.functions.numbers import row_hash, is_number
from lanewise.operators.frames import (
    KEYS_PER_FRAME,
    box_key,
    distinct_frames,
    flatten_frames,
)
from lanewise.operators.sequences import BLOCK_SIZE, with_previous
from lanewise.schemas import DETECTIONS, MOTION

AXES = ("x", "y")
DELTA_TOLERANCE = 1e-3
VELOCITY_TOLERANCE = 1e-4


def with_motion(
    boxes: DataFrame,
    track_key: Sequence[str] = TRACK_KEY,
    divisor: float = FRAME_RATE,
    nan_as_null: bool = False,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Add each box centre's displacement from the track's previous box, and velocity (displacement / `divisor`).

    Boxes within a track are ordered by frame_id and box_no, regardless of gaps. Displacement is 0 when
    there is no previous centre. Boxes with a null track_id are dropped. A video's untracked (NaN) boxes
    are treated as one track, or also dropped if `nan_as_null` is set. Input already partitioned by
    video_id and `_block` keeps its blocks and is not reshuffled; `track_key` must then include video_id.
    """
    has_track = is_number("track_id") if nan_as_null else F.col("track_id").isNotNull()
    centres = {axis: stored_centre(axis) for axis in AXES}
    tracked = boxes.filter(has_track).withColumns({"box_key": box_key(), **centres})
    partition_keys = ["video_id"] if "_block" in boxes.columns else ()
    lagged = with_previous(
        tracked,
        track_key,
        "box_key",
        AXES,
        block=block * KEYS_PER_FRAME,
        dealt_by=partition_keys,
    )
    motion = {}
    for axis in AXES:
        previous = F.col("previous")[axis]
        motion[f"{axis}_delta"] = F.when(previous.isNull(), 0.0).otherwise(
            F.col(axis) - previous
        )
        motion[f"{axis}_velocity"] = motion[f"{axis}_delta"] / divisor
    return lagged.select(
        *boxes.drop("_block").columns,
        *(motion[name].alias(name) for name in MOTION.names),
    )


def as_detections(boxes: DataFrame) -> DataFrame:
    """Project boxes with motion columns onto the detections table schema."""
    return boxes.withColumnRenamed("conf", "confiance").select(*DETECTIONS.names)


def detections_from_frames(frames: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """Flatten nested frames into detection rows, deriving the partition columns from video_id."""
    boxes = with_motion(
        flatten_frames(distinct_frames(frames)), nan_as_null=nan_as_null
    )
    return as_detections(boxes.withColumns(naming.parse_video_id()))


def audit_motion(
    detections: DataFrame, divisor: float = FRAME_RATE, block: int = BLOCK_SIZE
) -> DataFrame:
    """Count, per video, the stored displacements and velocities that differ from recomputed values.

    Only boxes with an unambiguous displacement are checked: the box and its predecessor, if any,
    must each have finite corners and be the track's only distinct box in their frame.
    """
    derived_cols = {
        "sound": has_finite_corners(),
        **{axis: centre(axis) for axis in AXES},
    }
    frames = (
        detections.filter(is_number("track_id"))
        .withColumns({"fingerprint": row_hash(*DETECTIONS.names), **derived_cols})
        .groupBy(*TRACK_KEY, "frame_id")
        .agg(
            (F.min("fingerprint") == F.max("fingerprint")).alias("alone"),
            *(F.max(name).alias(name) for name in (*derived_cols, *MOTION.names)),
        )
        .withColumn("sound", F.col("sound") & F.col("alone"))
    )
    # Lagging every column keeps both reads of `frames` identical, so they share one scan and shuffle.
    lagged = with_previous(
        frames, TRACK_KEY, "frame_id", [*derived_cols, *MOTION.names], block=block
    )
    auditable = lagged.filter(
        F.col("sound") & F.coalesce("previous.sound", F.lit(True))
    )

    def count_mismatches(metric: str, scale: float, tolerance: float) -> Column:
        matches = [
            F.abs(
                F.col(f"{axis}_{metric}")
                - F.coalesce(F.col(axis) - F.col("previous")[axis], F.lit(0.0)) / scale
            )
            <= tolerance
            for axis in AXES
        ]
        return F.count_if(~F.coalesce(matches[0] & matches[1], F.lit(False))).alias(
            f"bad_{metric}_rows"
        )

    return auditable.groupBy("video_id").agg(
        F.count("*").alias("checked_rows"),
        count_mismatches("delta", 1, DELTA_TOLERANCE),
        count_mismatches("velocity", divisor, VELOCITY_TOLERANCE),
    )
