"""Track stitching: merge tracks that were fragmented by occlusion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import TRACK_KEY
from lanewise.functions.geometry import grid_cell, explode_grid_cells, vector_length
from lanewise.operators.components import connected_components
from lanewise.operators.tracks import track_ends
from lanewise.sources.storage import materialise


def stitch_tracks(
    detections: DataFrame, max_gap: int = 6, pixels_per_frame: float = 20
) -> DataFrame:
    """Group each video's tracks into objects, linking a track to those that start nearby soon after it ends.

    The `object_id` is the smallest track id in the group.
    """
    endpoints = materialise(track_ends(detections))
    roots = connected_components(
        _candidate_links(endpoints, max_gap, pixels_per_frame)
    ).withColumnRenamed("node", "track_id")
    members = endpoints.join(roots, list(TRACK_KEY), "left").withColumn(
        "object_id", F.coalesce("root", "track_id")
    )
    objects = members.groupBy("video_id", "object_id").agg(
        F.count("*").alias("track_count"),
        F.min("first_frame").alias("first_frame"),
        F.max("last_frame").alias("last_frame"),
    )
    stitched = members.select(*TRACK_KEY, "object_id").join(
        materialise(objects), ["video_id", "object_id"]
    )
    return stitched.select(
        *TRACK_KEY, "object_id", "track_count", "first_frame", "last_frame"
    )


def _candidate_links(
    endpoints: DataFrame, max_gap: int, pixels_per_frame: float
) -> DataFrame:
    """Return edges from track `a` to each track `b` that starts within the gap and distance limits of its end.

    Each track end is exploded to its few reachable frames and grid cells, so starts can be matched with an equi-join.
    """
    cell_size = max_gap * pixels_per_frame
    radius = F.col("gap") * pixels_per_frame
    x, y = F.col("x_last"), F.col("y_last")
    search_cells = (
        endpoints.select("video_id", F.col("track_id").alias("a"), "last_frame", x, y)
        .withColumn("gap", F.explode(F.sequence(F.lit(1), F.lit(max_gap))))
        .withColumn("cell_x", explode_grid_cells(x - radius, x + radius, cell_size))
        .withColumn("cell_y", explode_grid_cells(y - radius, y + radius, cell_size))
        .withColumn("first_frame", F.col("last_frame").cast("long") + F.col("gap"))
    )
    starts = endpoints.select(
        "video_id", F.col("track_id").alias("b"), "first_frame", "x_first", "y_first"
    ).withColumns(
        {
            "cell_x": grid_cell("x_first", cell_size),
            "cell_y": grid_cell("y_first", cell_size),
        }
    )
    return (
        search_cells.join(starts, ["video_id", "first_frame", "cell_x", "cell_y"])
        .filter(vector_length(F.col("x_first") - x, F.col("y_first") - y) <= radius)
        .select("video_id", "a", "b")
    )
