"""IoU-based box comparison, within a frame or vectorised across many pairs of frames."""

from typing import NamedTuple

import numpy as np


class Boxes(NamedTuple):
    """Rows of x_min, y_min, x_max, y_max, each with a scene id. Only boxes in the same scene can match."""

    corners: np.ndarray
    scenes: np.ndarray

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right edges as complex numbers, so that NumPy sorts them by scene and then by x."""
        return (
            self.scenes + 1j * self.corners[:, 0],
            self.scenes + 1j * self.corners[:, 2],
        )


def compute_iou(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise intersection over union (IoU)."""
    sides = np.maximum(
        np.minimum(a[:, 2:], b[:, 2:]) - np.maximum(a[:, :2], b[:, :2]), 0
    )
    intersection = sides[:, 0] * sides[:, 1]
    area_sum = (a[:, 2] - a[:, 0]) * (a[:, 3] - a[:, 1]) + (b[:, 2] - b[:, 0]) * (
        b[:, 3] - b[:, 1]
    )
    return intersection / (area_sum - intersection)


def non_max_suppression(boxes: np.ndarray, max_iou: float) -> np.ndarray:
    """Drop a frame's degenerate raw boxes, apply greedy NMS and return the rest by descending confidence."""
    if not len(boxes):
        return boxes
    corners = boxes[:, :4].astype(np.float64)
    has_area = np.isfinite(corners).all(axis=1) & (corners[:, 2:] > corners[:, :2]).all(
        axis=1
    )
    by_confidence = np.argsort(-boxes[:, -2], kind="stable")
    candidates = by_confidence[has_area[by_confidence]]
    keep_indices = []
    while len(candidates):
        keep_indices.append(candidates[0])
        candidates = candidates[1:][
            compute_iou(corners[candidates[:1]], corners[candidates[1:]]) <= max_iou
        ]
    return boxes[keep_indices]


def sweep_candidate_pairs(
    previous: Boxes, current: Boxes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of box pairs that may overlap, using a sweep line along the x axis."""
    (previous_left, previous_right), (left, right) = previous.edges(), current.edges()
    by_left = np.argsort(left)
    start = np.searchsorted(
        np.maximum.accumulate(right[by_left]), previous_left, side="right"
    )
    counts = np.maximum(np.searchsorted(left[by_left], previous_right) - start, 0)
    i = np.repeat(np.arange(len(counts)), counts)
    offsets = np.arange(len(i)) - (np.cumsum(counts) - counts)[i]
    return i, by_left[start[i] + offsets]


def match_by_iou(
    previous: Boxes, current: Boxes, min_iou: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily match boxes one-to-one by descending IoU, breaking ties by index."""
    i, j = sweep_candidate_pairs(previous, current)
    ious = compute_iou(previous.corners[i], current.corners[j])
    by_iou = np.lexsort((j, i, -ious))[: np.count_nonzero(ious >= min_iou)]
    matches, matched_current = {}, set()
    for previous_index, current_index in zip(i[by_iou].tolist(), j[by_iou].tolist()):
        if previous_index not in matches and current_index not in matched_current:
            matches[previous_index] = current_index
            matched_current.add(current_index)
    return np.array(list(matches), dtype=int), np.array(
        list(matches.values()), dtype=int
    )
