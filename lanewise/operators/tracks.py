"""Per-frame positions of tracked objects and the track metrics derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import FOOTAGE_ROOT, FRAME_RATE, TRACK_KEY
from lanewise.functions import naming
from lanewise.functions.geometry import centre, has_finite_corners, vector_length
from lanewise.functions.numbers import is_number
from lanewise.operators.footage import fps_or_default
from lanewise.operators.sequences import BLOCK_SIZE, with_previous, with_previous_within

CAMERA_TRACK = ("camera", *TRACK_KEY)

# Motion between two observations of a track cannot be inferred across a longer gap.
MAX_STEP_FRAMES = FRAME_RATE


def tracked_boxes(detections: DataFrame) -> DataFrame:
    """Filter to boxes with a valid track id and four finite corners."""
    return detections.filter(is_number("track_id") & has_finite_corners())


def positions(detections: DataFrame, track_key: Sequence[str] = TRACK_KEY) -> DataFrame:
    """Return one row per track and frame, with the mean box centre as x and y."""
    boxes = tracked_boxes(detections)
    return boxes.groupBy(*track_key, "frame_id").agg(
        F.avg(centre("x")).alias("x"), F.avg(centre("y")).alias("y")
    )


def aggregate_by_track(
    boxes: DataFrame, track_key: Sequence[str] = TRACK_KEY, **measures: Column
) -> DataFrame:
    """Return the mean of each measure and the most frequent class per track, breaking ties by smallest class name."""
    by_class = boxes.groupBy(*track_key, "class_name").agg(
        F.count("*").alias("boxes"),
        *(F.sum(measure).alias(f"{name}_sum") for name, measure in measures.items()),
        *(
            F.count(measure).alias(f"{name}_count")
            for name, measure in measures.items()
        ),
    )
    class_sort_key = F.when(
        F.col("class_name").isNotNull(), F.struct(-F.col("boxes"), "class_name")
    )
    return by_class.groupBy(*track_key).agg(
        F.min(class_sort_key)["class_name"].alias("class_name"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in measures
        ),
    )


def step_frames() -> Column:
    """Return the number of frames since the `previous` position."""
    return F.col("frame_id") - F.col("previous.frame_id")


def step_length() -> Column:
    """Return the distance in pixels from the `previous` position."""
    return vector_length(
        F.col("x") - F.col("previous.x"), F.col("y") - F.col("previous.y")
    )


def steps(
    detections: DataFrame, max_frames: int = MAX_STEP_FRAMES, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return positions that are at most `max_frames` after their track's `previous` position."""
    return with_previous_within(
        positions(detections),
        TRACK_KEY,
        "frame_id",
        ["x", "y"],
        reach=max_frames,
        block=block,
    )


def _end_aggregates() -> list[Column]:
    return [
        F.min("frame_id").alias("first_frame"),
        F.max("frame_id").alias("last_frame"),
        F.count("*").alias("frames_seen"),
        *(F.min_by(axis, "frame_id").alias(f"{axis}_first") for axis in "xy"),
        *(F.max_by(axis, "frame_id").alias(f"{axis}_last") for axis in "xy"),
    ]


def track_ends(
    detections: DataFrame, track_key: Sequence[str] = TRACK_KEY
) -> DataFrame:
    """Return each track's first and last frame and position, and its frame count."""
    return positions(detections, track_key).groupBy(*track_key).agg(*_end_aggregates())


def camera_track_ends(detections: DataFrame) -> DataFrame:
    """Return `track_ends` for rows with a non-null camera, including the camera in the track key."""
    return track_ends(detections.filter(F.col("camera").isNotNull()), CAMERA_TRACK)


def summarise_tracks(detections: DataFrame, block: int = BLOCK_SIZE) -> DataFrame:
    """Summarise each track's frame coverage, displacement, path length and most frequent class."""
    paths = (
        with_previous(
            positions(detections), TRACK_KEY, "frame_id", ["x", "y"], block=block
        )
        .groupBy(*TRACK_KEY)
        .agg(
            *_end_aggregates(),
            F.max(step_frames()).alias("longest_gap"),
            F.sum(step_length()).alias("path_length"),
        )
        .fillna(0, ["longest_gap", "path_length"])
    )
    return paths.join(
        aggregate_by_track(tracked_boxes(detections)), list(TRACK_KEY)
    ).select(
        *TRACK_KEY,
        "first_frame",
        "last_frame",
        "frames_seen",
        "longest_gap",
        *(
            (F.col(f"{axis}_last") - F.col(f"{axis}_first")).alias(f"{axis}_shift")
            for axis in "xy"
        ),
        "path_length",
        "class_name",
    )


def clock_speeds(
    detections: DataFrame, recordings: DataFrame, root: str = FOOTAGE_ROOT
) -> DataFrame:
    """Compute mean and maximum speed per video in pixels per second, using its recording's frame rate."""
    per_frame = (
        steps(detections)
        .groupBy("video_id")
        .agg(
            F.count("*").alias("step_count"),
            (F.sum(step_length()) / F.sum(step_frames())).alias("mean_speed"),
            F.max(step_length() / step_frames()).alias("max_speed"),
        )
    )
    return (
        per_frame.withColumns(naming.parse_video_id())
        .withColumn("path", naming.recording_path(root))
        .join(recordings.select("path", "fps"), "path", "left")
        .select(
            "video_id",
            fps_or_default().alias("fps"),
            "step_count",
            *(
                (F.col(name) * fps_or_default()).alias(name)
                for name in ("mean_speed", "max_speed")
            ),
        )
    )


def fill_gaps(detections: DataFrame, max_frames: int = MAX_STEP_FRAMES) -> DataFrame:
    """Return linearly interpolated positions for the missing frames in short track gaps."""
    gaps = steps(detections, max_frames).filter(step_frames() > 1)
    missing_frames = gaps.withColumn(
        "elapsed", F.explode(F.sequence(F.lit(1), step_frames() - 1))
    )
    previous = F.col("previous")
    fraction = F.col("elapsed") / step_frames()
    return missing_frames.select(
        *TRACK_KEY,
        (previous["frame_id"] + F.col("elapsed")).alias("frame_id"),
        *(
            (previous[axis] + (F.col(axis) - previous[axis]) * fraction).alias(axis)
            for axis in "xy"
        ),
        (step_frames() - 1).alias("lost_frames"),
    )
