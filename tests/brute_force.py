"""Brute-force, in-memory reference implementations of logic that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict

import numpy as np

from lanewise.conventions import CORNER_COLUMNS, IMAGE_SIZE


def valid_boxes(frames: list[dict]) -> dict[tuple[str, int], dict[int, dict]]:
    """Map each distinct frame to its finite, positive-area boxes, keyed by index in the detections list."""

    def is_valid(box: dict | None) -> bool:
        finite = box is not None and all(
            box[name] is not None and math.isfinite(box[name])
            for name in CORNER_COLUMNS
        )
        return finite and box["x_max"] > box["x_min"] and box["y_max"] > box["y_min"]

    return {
        (frame["video_id"], frame["frame_id"]): {
            box_no: box
            for box_no, box in enumerate(frame["detections"] or [])
            if is_valid(box)
        }
        for frame in frames
    }


def compute_iou(a: dict, b: dict) -> float:
    width = max(0, min(a["x_max"], b["x_max"]) - max(a["x_min"], b["x_min"]))
    height = max(0, min(a["y_max"], b["y_max"]) - max(a["y_min"], b["y_min"]))
    area_sum = sum(
        (box["x_max"] - box["x_min"]) * (box["y_max"] - box["y_min"]) for box in (a, b)
    )
    return width * height / (area_sum - width * height)


def assign_tracks_by_iou(frames: list[dict]) -> list[tuple]:
    by_frame = valid_boxes(frames)
    track_ids = {}
    track_counts = Counter()
    for (video_id, frame_id), boxes in sorted(by_frame.items()):
        previous = by_frame.get((video_id, frame_id - 1), {})
        matches = {}
        for neg_iou, i, j in sorted(
            (-compute_iou(a, b), i, j)
            for i, a in previous.items()
            for j, b in boxes.items()
        ):
            if -neg_iou >= 0.25 and j not in matches and i not in matches.values():
                matches[j] = i
        for box_no in boxes:
            if box_no in matches:
                track_ids[video_id, frame_id, box_no] = track_ids[
                    video_id, frame_id - 1, matches[box_no]
                ]
            else:
                track_counts[video_id] += 1
                track_ids[video_id, frame_id, box_no] = track_counts[video_id]
    return [(*key, track_id) for key, track_id in track_ids.items()]


def suppress_duplicates(frames: list[dict]) -> list[tuple]:
    def confidence_sort_key(box: dict) -> tuple:
        return (
            (1, 0)
            if box["conf"] is None or math.isnan(box["conf"])
            else (0, -box["conf"])
        )

    rows = []
    for frame_key, boxes in valid_boxes(frames).items():
        keep_indices = []
        for _, box_no in sorted(
            (confidence_sort_key(box), box_no) for box_no, box in boxes.items()
        ):
            suppressed_by = next(
                (i for i in keep_indices if compute_iou(boxes[i], boxes[box_no]) > 0.5),
                None,
            )
            if suppressed_by is None:
                keep_indices.append(box_no)
            rows.append((*frame_key, box_no, suppressed_by is None, suppressed_by))
    return rows


def groups(edges: list[tuple]) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


def detect_bright_boxes(clips: list[dict]) -> list[tuple]:
    rows = []
    for clip in clips:
        width = clip["width"] or 0
        height = clip["height"] or 0
        content = clip["content"] or b""
        if width < 1 or height < 1:
            continue
        for frame_id in range(len(content) // (width * height)):
            image = np.frombuffer(
                content, np.uint8, width * height, frame_id * width * height
            ).reshape(height, width)
            bright = set(map(tuple, np.argwhere(image >= 128).tolist()))
            edges = [
                ((y, x), adjacent)
                for y, x in bright
                for adjacent in [(y + 1, x), (y, x + 1)]
                if adjacent in bright
            ]
            for region in (region for region in groups(edges) if len(region) >= 4):
                ys, xs = zip(*region)
                corners = (
                    np.array([min(xs), min(ys), max(xs) + 1, max(ys) + 1])
                    * IMAGE_SIZE
                    / ([width, height] * 2)
                )
                values = np.float32([*corners, image[ys, xs].mean() / 255])
                rows.append((clip["video_id"], frame_id, *values.tolist()))
    return rows
