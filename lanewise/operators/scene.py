"""Scene analytics across each camera's videos: lane direction, origin-destination flows and occupancy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.conventions import IMAGE_SIZE, TRACK_KEY
from lanewise.functions.geometry import (
    grid_cell,
    centre,
    clamped_grid_cell,
    has_finite_corners,
    stored_speed,
)
from lanewise.functions.numbers import is_number
from lanewise.operators.tracks import CAMERA_TRACK, camera_track_ends
from lanewise.sources.storage import materialise


def _share_of_camera(count_col: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy("camera"))


def wrong_way_tracks(
    detections: DataFrame,
    min_shift: float = 200,
    lane_height: float = 60,
    min_lane_tracks: int = 5,
    min_opposing_percent: int = 80,
) -> DataFrame:
    """Return tracks that cross the image against the dominant direction for their camera and lane."""
    x_shift = F.col("x_last") - F.col("x_first")
    crossing_tracks = materialise(
        camera_track_ends(detections)
        .filter(F.abs(x_shift) >= min_shift)
        .select(
            *CAMERA_TRACK,
            grid_cell((F.col("y_first") + F.col("y_last")) / 2, lane_height)
            .try_cast("int")
            .alias("lane"),
            F.when(x_shift > 0, "right").otherwise("left").alias("direction"),
            x_shift.alias("x_shift"),
        )
    )

    def count_opposing(direction: str) -> Column:
        opposing_count = F.count_if(F.col("direction") != direction)
        return F.struct(
            F.lit(direction).alias("direction"), opposing_count.alias("opposing_tracks")
        )

    opposing_counts = F.array(count_opposing("left"), count_opposing("right"))
    wrong_way_directions = (
        crossing_tracks.groupBy("camera", "lane")
        .agg(F.count("*").alias("lane_tracks"), opposing_counts.alias("against"))
        .select("camera", "lane", "lane_tracks", F.inline("against"))
        .filter(F.col("lane_tracks") >= min_lane_tracks)
        .filter(
            F.col("opposing_tracks") * 100
            >= F.col("lane_tracks") * min_opposing_percent
        )
    )
    flagged = crossing_tracks.join(
        wrong_way_directions, ["camera", "lane", "direction"]
    )
    return flagged.select(*crossing_tracks.columns, "lane_tracks", "opposing_tracks")


def origin_destination(detections: DataFrame, zones_per_side: int = 3) -> DataFrame:
    """Compute the track count and median duration per camera, origin zone and destination zone."""

    def get_zone(endpoint: str) -> Column:
        column, row = (
            clamped_grid_cell(
                f"{axis}_{endpoint}", IMAGE_SIZE / zones_per_side, zones_per_side
            )
            for axis in "xy"
        )
        return row * zones_per_side + column

    duration = F.col("last_frame") - F.col("first_frame")
    movements = (
        camera_track_ends(detections)
        .filter(F.col("frames_seen") > 1)
        .groupBy(
            "camera",
            get_zone("first").alias("origin"),
            get_zone("last").alias("destination"),
        )
        .agg(
            F.count("*").alias("track_count"), F.median(duration).alias("median_frames")
        )
    )
    share = _share_of_camera("track_count").alias("share")
    return movements.select(
        "camera", "origin", "destination", "track_count", share, "median_frames"
    )


def occupancy_heatmap(detections: DataFrame, cells_per_side: int = 16) -> DataFrame:
    """Compute the box count, track count and mean speed per camera and image grid cell."""
    in_bounds = centre("x").between(0, IMAGE_SIZE) & centre("y").between(0, IMAGE_SIZE)
    speed = F.when(is_number("track_id"), stored_speed())
    cell_cols = [
        clamped_grid_cell(
            centre(axis), IMAGE_SIZE / cells_per_side, cells_per_side
        ).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    heatmap = (
        detections.filter(
            F.col("camera").isNotNull() & has_finite_corners() & in_bounds
        )
        .groupBy("camera", *cell_cols, *TRACK_KEY)
        .agg(
            F.count("*").alias("boxes"),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speed_count"),
        )
        .groupBy("camera", "cell_x", "cell_y")
        .agg(
            F.sum("boxes").alias("box_count"),
            F.count_if(is_number("track_id")).alias("track_count"),
            F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("mean_speed"),
        )
    )
    share = _share_of_camera("box_count").alias("share")
    return heatmap.select(
        "camera", "cell_x", "cell_y", "box_count", share, "track_count", "mean_speed"
    )
