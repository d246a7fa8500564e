"""Find each camera's main routes by k-means clustering of track start and end points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.conventions import IMAGE_SIZE
from lanewise.functions.geometry import clamped_grid_cell
from lanewise.operators.tracks import CAMERA_TRACK, camera_track_ends
from lanewise.schemas import DOUBLE, INT, STRING, record
from lanewise.session import spread
from lanewise.sources.storage import materialise

POINT_COLUMNS = ("x_first", "y_first", "x_last", "y_last")
CENTROIDS = record(camera=STRING, route=INT, **dict.fromkeys(POINT_COLUMNS, DOUBLE))

# Each camera has at most CELLS_PER_SIDE ** 4 grid cells, regardless of its track count.
CELLS_PER_SIDE = 16


def route_points(detections: DataFrame, min_frames: int = 10) -> DataFrame:
    """Return the first and last position of each track seen in at least `min_frames` frames."""
    return (
        camera_track_ends(detections)
        .filter(F.col("frames_seen") >= min_frames)
        .select(*CAMERA_TRACK, *POINT_COLUMNS)
    )


def cluster_routes(
    points: DataFrame, num_routes: int = 4, seed: int = 0, tolerance: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their `route` and `distance` to its centroid, and the centroids (CENTROIDS schema).

    Centroids are initialised by fitting to each camera's grid cells, then refined with Lloyd iterations
    over all points until the fraction of points closer to another centroid is at most `tolerance`.
    """
    points = materialise(points)
    centroids = _collect_centroids_by_camera(_fit_to_cells(points, num_routes, seed))
    nearest = F.array_min(_centroid_distances())
    current = F.get(
        F.filter(
            _centroid_distances(), lambda centroid: centroid["route"] == F.col("route")
        ),
        0,
    )
    is_misassigned = nearest["distance"] < F.col("distance")
    while True:
        assigned = materialise(
            points.join(centroids, "camera").select(
                *points.columns, nearest["route"].alias("route")
            )
        )
        centroids = _collect_centroids_by_camera(
            assigned.groupBy("camera", "route").agg(*_mean_point())
        )
        with_distance = assigned.join(centroids, "camera").withColumn(
            "distance", current["distance"]
        )
        misassigned_count, total_count = with_distance.agg(
            F.count_if(is_misassigned), F.count("*")
        ).first()
        if misassigned_count <= tolerance * total_count:
            return with_distance.drop("centres"), centroids.select(
                "camera", F.inline("centres")
            )


def _mean_point() -> list[Column]:
    return [F.avg(name).alias(name) for name in POINT_COLUMNS]


def _collect_centroids_by_camera(centroids: DataFrame) -> DataFrame:
    return materialise(
        centroids.groupBy("camera").agg(
            F.collect_list(F.struct("route", *POINT_COLUMNS)).alias("centres")
        )
    )


def _centroid_distances() -> Column:
    def compute_distance(centroid: Column) -> Column:
        squared_distance = sum(
            (F.col(name) - centroid[name]) ** 2 for name in POINT_COLUMNS
        )
        return F.struct(
            F.sqrt(squared_distance).alias("distance"), centroid["route"].alias("route")
        )

    return F.transform("centres", compute_distance)


def _fit_to_cells(points: DataFrame, num_routes: int, seed: int) -> DataFrame:
    def fit(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([(name, "ascending") for name in POINT_COLUMNS])
        means = np.column_stack([cells[name].to_numpy() for name in POINT_COLUMNS])
        centroids = _weighted_kmeans(
            means, cells["weight"].to_numpy(), num_routes, seed
        )
        columns = [
            pa.repeat(cells["camera"][0], len(centroids)),
            np.arange(len(centroids), dtype=np.int32),
            *centroids.T,
        ]
        return pa.table(columns, names=CENTROIDS.names)

    cell_cols = [
        clamped_grid_cell(name, IMAGE_SIZE / CELLS_PER_SIDE, CELLS_PER_SIDE).alias(
            f"{name}_cell"
        )
        for name in POINT_COLUMNS
    ]
    cells = points.groupBy("camera", *cell_cols).agg(
        F.count("*").alias("weight"), *_mean_point()
    )
    return (
        spread(cells.select("camera", "weight", *POINT_COLUMNS), "camera")
        .groupBy("camera")
        .applyInArrow(fit, CENTROIDS)
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, n_init: int = 10
) -> np.ndarray:
    """Return up to `k` centroids from the best of `n_init` k-means++ runs, sorted lexicographically."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while (
            len(centroids) < k
            and (
                sampling_weights := weights * squared_distances(centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        labels = None
        while True:
            nearest = squared_distances(centroids).argmin(axis=1)
            if np.array_equal(nearest, labels):
                return centroids
            labels = nearest
            member_weights = weights * (labels == np.unique(labels)[:, None])
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )

    best = min(
        (run_kmeans() for _ in range(n_init)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return best[np.lexsort(best.T[::-1])]
