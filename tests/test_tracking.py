import os
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from lanewise.conventions import CORNER_COLUMNS
from lanewise.operators.frames import flatten_frames
from lanewise.operators.tracking import measure_track_agreement, assign_tracks
from lanewise.queries import tracks
from lanewise.session import defaults
from lanewise.vision.trackers import (
    NO_TRACK,
    OverlapTracker,
    PredictiveTracker,
    RuleTracker,
)
from tests import brute_force, building
from tests.building import NAN, box, frame
from tests.comparing import assert_same_rows, read_input_rows, collect_rows

ASSIGNMENT_COLUMNS = ("video_id", "frame_id", "box_no", "new_track_id")


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def create_boxes_df(spark, frames):
    return flatten_frames(building.table(spark, "nested_frames", frames))


def count_track_id_pairs(assigned_df) -> Counter:
    return Counter(collect_rows(assigned_df, "track_id", "new_track_id"))


def test_iou_tracking_matches_brute_force(spark, folder):
    expected = brute_force.assign_tracks_by_iou(
        read_input_rows(folder, "nested_frames")
    )
    assert_same_rows(tracks.assign_tracks(spark, folder), expected)


def test_duplicate_suppression_matches_brute_force(spark, folder):
    expected = brute_force.suppress_duplicates(read_input_rows(folder, "nested_frames"))
    assert not all(is_kept for *_, is_kept, _ in expected)
    assert_same_rows(tracks.suppress_duplicate_boxes(spark, folder), expected)


@pytest.mark.parametrize("block", [1, 5])
def test_tracking_dense_frames_with_ties_is_independent_of_block_size(spark, block):
    x_positions = np.random.default_rng(4).integers(0, 12, (2, 40, 7)) * 10.0
    frames = [
        frame(frame_id, [box(x) for x in xs], video_id)
        for video_id, video_positions in zip("ab", x_positions)
        for frame_id, xs in enumerate(video_positions)
        if frame_id != 20
    ]
    with defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        assigned_df = assign_tracks(
            create_boxes_df(spark, frames), OverlapTracker(), block, boxes_per_call=30
        )
        assert_same_rows(
            assigned_df.select(*ASSIGNMENT_COLUMNS),
            brute_force.assign_tracks_by_iou(frames),
        )


def test_custom_matching_rule_determines_track_assignment(spark):
    def match_by_y_min(previous_boxes, current_boxes):
        return [
            (i, j)
            for i, a in enumerate(previous_boxes)
            for j, b in enumerate(current_boxes)
            if a[1] == b[1]
        ]

    frames = [
        frame(n, [box(90 * n, 50, track_id=1.0), box(400 - 90 * n, 300, track_id=2.0)])
        for n in (0, 1, 2, 4)
    ]
    assigned_df = assign_tracks(
        create_boxes_df(spark, frames), RuleTracker(match_by_y_min), block=2
    )
    assert count_track_id_pairs(assigned_df) == {
        (1, 1): 3,
        (2, 2): 3,
        (1, 3): 1,
        (2, 4): 1,
    }


def test_task_retries_do_not_change_track_assignments(spark, awkward_dir):
    class CrashOnceTracker:
        memory = 1

        def __call__(self, *args):
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return OverlapTracker()(*args)

    frames = read_input_rows(awkward_dir, "nested_frames")
    assigned_df = assign_tracks(
        create_boxes_df(spark, frames).distinct(), CrashOnceTracker()
    )
    assert_same_rows(
        assigned_df.select(*ASSIGNMENT_COLUMNS),
        brute_force.assign_tracks_by_iou(frames),
    )


@pytest.mark.parametrize("block", [30, 1800])
def test_predictive_tracking_keeps_ids_through_occlusions_crossings_and_low_confidence(
    spark, block
):
    frames = []
    for n in range(70):
        occluded = [] if 25 <= n < 37 else [box(20 + 6 * n, 100, track_id=1.0)]
        oncoming = [
            box(460 - 4 * n, 104, track_id=2.0, conf=0.2 if 5 < n < 50 else 0.9)
        ]
        false_positive = [box(400, 400, track_id=3.0, conf=0.2)] * (n == 8)
        frames.append(frame(n, occluded + oncoming + false_positive))
    frames.append(frame(101, [box(60, 104, track_id=4.0)]))
    assigned_df = assign_tracks(
        create_boxes_df(spark, frames), PredictiveTracker(), block
    )
    assert count_track_id_pairs(assigned_df) == {
        (1, 1): 58,
        (2, 2): 70,
        (3, None): 1,
        (4, 3): 1,
    }


def test_low_confidence_track_keeps_id_across_block_boundary_at_any_offset(spark):
    frames = [
        frame(
            start + n,
            [box(20 + 4 * n, conf=0.3 if 20 <= n < 80 else 0.9)],
            f"from {start}",
        )
        for start in (100, *range(1700, 1801, 10))
        for n in range(100)
    ]
    assert count_track_id_pairs(
        assign_tracks(create_boxes_df(spark, frames), PredictiveTracker())
    ) == {(1, 1): len(frames)}


def generate_random_scene(
    seed: int, first_frame_id: int, num_frames: int
) -> list[dict]:
    """Generate frames with random crossing trajectories, long low-confidence intervals and occlusions."""
    rng = np.random.default_rng(seed)
    boxes_by_frame = [[] for _ in range(num_frames)]
    for _ in range(8):
        velocity = rng.normal(0, 0.7, 2) + rng.normal(0, 0.05, (num_frames, 2)).cumsum(
            axis=0
        )
        trajectory = (
            rng.uniform(150, 300, 2)
            + velocity.cumsum(axis=0)
            + rng.normal(0, 1, (num_frames, 2))
        )
        confidences = np.repeat(
            rng.choice([0.9, 0.3, 0.3, 0.0], num_frames),
            rng.integers(1, 45, num_frames),
        )
        for boxes, centre, confidence in zip(
            boxes_by_frame, (trajectory * 4).round() / 4, confidences
        ):
            boxes += [box(*centre, conf=confidence)] * bool(confidence)
    return [
        frame(first_frame_id + n, boxes, f"scene {seed}")
        for n, boxes in enumerate(boxes_by_frame)
    ]


def tracked_in_one_go(frames: list[dict]) -> list[tuple]:
    boxes = [
        (row["video_id"], row["frame_id"], box_no, det)
        for row in frames
        for box_no, det in enumerate(row["detections"])
    ]
    values = np.array(
        [
            [frame_id, *(det[name] for name in CORNER_COLUMNS), det["conf"]]
            for _, frame_id, _, det in boxes
        ]
    )
    labels = PredictiveTracker()(values[:, 0].astype(int), values[:, 1:5], values[:, 5])
    track_id_by_label = {
        label: track_id
        for track_id, label in enumerate(sorted(set(labels) - {NO_TRACK}), 1)
    }
    return [
        (*key, track_id_by_label.get(label)) for (*key, _), label in zip(boxes, labels)
    ]


@pytest.mark.parametrize("block", [30, 1800, 10**6])
def test_predictive_tracking_of_random_scenes_is_independent_of_block_size(
    spark, block
):
    scenes = [generate_random_scene(seed, 1600 + seed, 260) for seed in range(6)]
    assigned_df = assign_tracks(
        create_boxes_df(spark, sum(scenes, [])), PredictiveTracker(), block
    )
    assert_same_rows(
        assigned_df.select(*ASSIGNMENT_COLUMNS), sum(map(tracked_in_one_go, scenes), [])
    )


def test_predictive_tracking_returns_all_valid_boxes_with_unique_track_ids_per_frame(
    spark, folder
):
    rows = collect_rows(tracks.predictive_tracking(spark, folder), *ASSIGNMENT_COLUMNS)
    valid_boxes = brute_force.valid_boxes(read_input_rows(folder, "nested_frames"))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, box_no) for key, boxes in valid_boxes.items() for box_no in boxes
    )
    frame_track_keys = [
        (video_id, frame_id, track_id)
        for video_id, frame_id, _, track_id in rows
        if track_id
    ]
    assert len(set(frame_track_keys)) == len(frame_track_keys)


def test_predicted_tracks_agree_with_held_out_track_ids(spark, data_dir):
    agreement_pdf = tracks.tracking_agreement(spark, data_dir).toPandas()
    assert np.average(agreement_pdf.purity, weights=agreement_pdf.box_count) > 0.85
    assert (
        np.average(agreement_pdf.completeness, weights=agreement_pdf.box_count) > 0.85
    )


def test_agreement_distinguishes_merged_from_split_tracks(spark):
    merged_rows = [("mixed", 1.0, 1)] * 3 + [
        ("mixed", 2.0, 1),
        ("mixed", NAN, 1),
        ("mixed", None, 1),
        ("mixed", 1.0, None),
    ]
    split_rows = [("split", 1.0, 1), ("split", 1.0, 2)]
    boxes_df = spark.createDataFrame(
        merged_rows + split_rows, "video_id string, track_id float, new_track_id long"
    )
    assert_same_rows(
        measure_track_agreement(boxes_df),
        [("mixed", 4, 2, 1, 0.75, 1.0), ("split", 2, 1, 2, 1.0, 0.5)],
    )


def test_block_shorter_than_tracker_memory_raises(spark):
    with pytest.raises(ValueError, match="memory"):
        assign_tracks(create_boxes_df(spark, []), PredictiveTracker(), block=10)
