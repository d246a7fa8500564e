"""Traffic events in a video: flow over time, line crossings, stops, crowding and near misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import FRAME_KEY, FRAME_RATE, IMAGE_SIZE, TRACK_KEY
from lanewise.functions.geometry import grid_cell, explode_grid_cells, vector_length
from lanewise.functions.numbers import is_number
from lanewise.operators.sequences import (
    BLOCK_SIZE,
    block_index,
    with_row_number,
    with_run_start,
)
from lanewise.operators.tracks import positions, step_length, steps
from lanewise.sources.storage import materialise

FRAMES_PER_MINUTE = 60 * FRAME_RATE


def minute_flow(detections: DataFrame) -> DataFrame:
    """Count active, new and cumulative tracks per video and minute, filling gaps between active minutes.

    The windows run over per-minute rows, never over individual boxes.
    """
    tracked = detections.filter(is_number("track_id"))
    track_minutes = tracked.select(
        *TRACK_KEY,
        block_index("frame_id", FRAMES_PER_MINUTE).cast("int").alias("minute"),
    ).distinct()
    is_new = (
        F.lag("minute").over(Window.partitionBy(*TRACK_KEY).orderBy("minute")).isNull()
    )
    active_minutes = (
        track_minutes.withColumn("is_new", is_new)
        .groupBy("video_id", F.col("minute").alias("busy_minute"))
        .agg(
            F.count("*").alias("active_tracks"),
            F.count_if("is_new").alias("new_tracks"),
        )
    )
    next_active_minute = F.lead("busy_minute").over(
        Window.partitionBy("video_id").orderBy("busy_minute")
    )
    is_active = F.col("minute") == F.col("busy_minute")
    minutes = (
        active_minutes.withColumn(
            "until", F.coalesce(next_active_minute - 1, "busy_minute")
        )
        .withColumn("minute", F.explode(F.sequence("busy_minute", "until")))
        .select(
            "video_id",
            "minute",
            *(
                F.when(is_active, F.col(name)).otherwise(0).alias(name)
                for name in ("active_tracks", "new_tracks")
            ),
        )
    )
    running_window = Window.partitionBy("video_id").orderBy("minute")
    return minutes.select(
        "*",
        F.sum("new_tracks").over(running_window.rowsBetween(-4, 0)).alias("new_last_5"),
        F.sum("new_tracks").over(running_window).alias("total_tracks"),
    )


def line_crossings(
    detections: DataFrame, line_x: float = IMAGE_SIZE / 2, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return each track's first crossing of a vertical line per direction, with sequence number and headway."""
    is_right = F.col("x") >= line_x
    crossings = materialise(
        steps(detections, block=block)
        .filter(is_right != (F.col("previous.x") >= line_x))
        .groupBy(
            *TRACK_KEY, F.when(is_right, "right").otherwise("left").alias("direction")
        )
        .agg(F.min("frame_id").alias("frame_id"))
    )
    flow_key = ["video_id", "direction"]
    numbered = with_row_number(
        crossings,
        flow_key,
        "frame_id",
        "crossing_no",
        tiebreak=["track_id"],
        block=block,
    )
    previous = numbered.select(
        *flow_key,
        (F.col("crossing_no") + 1).alias("crossing_no"),
        F.col("frame_id").alias("before"),
    )
    headway = (F.col("frame_id") - F.col("before")).alias("headway_frames")
    return numbered.join(previous, [*flow_key, "crossing_no"], "left").select(
        *numbered.columns, headway
    )


def stops(
    detections: DataFrame,
    max_step_frames: int = 5,
    max_step_pixels: float = 1,
    min_frames: int = FRAME_RATE,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Find intervals of at least `min_frames` in which a track is stationary, within both step limits."""
    stationary_steps = materialise(
        steps(detections, max_step_frames, block)
        .filter(step_length() <= max_step_pixels)
        .select(
            *TRACK_KEY,
            F.col("previous.frame_id").alias("since"),
            "frame_id",
            "previous.x",
            "previous.y",
        )
    )
    duration_frames = F.col("end_frame") - F.col("start_frame")
    return (
        with_run_start(
            stationary_steps, TRACK_KEY, "since", "frame_id", max_gap=0, block=block
        )
        .groupBy(*TRACK_KEY, F.col("run_start").alias("start_frame"))
        .agg(
            F.max("frame_id").alias("end_frame"),
            *(F.min_by(axis, "since").alias(axis) for axis in "xy"),
        )
        .filter(duration_frames >= min_frames)
        .select(
            *TRACK_KEY,
            "start_frame",
            "end_frame",
            (duration_frames / FRAME_RATE).alias("seconds"),
            "x",
            "y",
        )
    )


def crowding_episodes(
    detections: DataFrame,
    min_load: int = 5,
    max_gap: int = FRAME_RATE,
    min_frames: int = 10,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the intervals of each video in which at least `min_load` tracks are visible at once."""
    crowded_frames = materialise(
        detections.filter(is_number("track_id"))
        .groupBy("frame_id", "video_id")
        .agg(F.collect_set("track_id").alias("in_view"))
        .filter(F.size("in_view") >= min_load)
    )
    frame_tracks = with_run_start(
        crowded_frames,
        ["video_id"],
        "frame_id",
        "frame_id",
        max_gap=max_gap,
        block=block,
    ).select(
        "video_id",
        F.col("run_start").alias("start_frame"),
        "frame_id",
        F.size("in_view").cast("long").alias("load"),
        F.posexplode("in_view").alias("place", "track_id"),
    )
    # Pack load into the high bits and subtract frame_id, so the maximum is the earliest frame at peak load.
    peak_sort_key = F.shiftleft("load", 32) - F.col("frame_id")
    return (
        frame_tracks.groupBy("video_id", "start_frame")
        .agg(
            F.max("frame_id").alias("end_frame"),
            F.count_if(F.col("place") == 0).alias("crowded_frames"),
            F.max("load").alias("peak_load"),
            F.max_by("frame_id", peak_sort_key).alias("peak_frame"),
            F.count_distinct("track_id").alias("track_count"),
        )
        .filter(F.col("end_frame") - F.col("start_frame") >= min_frames)
    )


def close_encounters(
    detections: DataFrame, radius: float = 30, min_frames: int = 3
) -> DataFrame:
    """Find near misses: pairs of tracks less than `radius` pixels apart in at least `min_frames` frames.

    Uses a grid-based spatial self-join. Each position probes only the cells within the radius
    and not to its left, so each pair is found once and distant objects are never compared.
    """
    cell_size = 4 * radius
    x, y = F.col("x"), F.col("y")
    points = positions(detections)
    probes = points.withColumn(
        "cell_x", explode_grid_cells(x, x + radius, cell_size)
    ).withColumn("cell_y", explode_grid_cells(y - radius, y + radius, cell_size))
    other = F.struct("track_id", "x", "y").alias("other")
    candidates = points.select(
        *FRAME_KEY,
        grid_cell(x, cell_size).alias("cell_x"),
        grid_cell(y, cell_size).alias("cell_y"),
        other,
    )
    distance = vector_length(x - F.col("other.x"), y - F.col("other.y"))
    is_left_of = (x < F.col("other.x")) | (
        (x == F.col("other.x")) & (F.col("track_id") < F.col("other.track_id"))
    )
    return (
        probes.join(candidates, [*FRAME_KEY, "cell_x", "cell_y"])
        .filter(is_left_of & (distance < radius))
        .groupBy(
            "video_id",
            F.least("track_id", "other.track_id").alias("track_a"),
            F.greatest("track_id", "other.track_id").alias("track_b"),
        )
        .agg(
            F.count("*").alias("close_frames"),
            F.min("frame_id").alias("first_frame"),
            F.max("frame_id").alias("last_frame"),
            F.min(distance).alias("min_distance"),
        )
        .filter(F.col("close_frames") >= min_frames)
    )
