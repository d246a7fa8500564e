"""Test displacement, velocity and the traffic summary against hand-calculated values."""

from lanewise.operators.frames import flatten_frames
from lanewise.operators.motion import detections_from_frames, with_motion
from lanewise.operators.summary import summarise_traffic
from lanewise.sources.datasets import read_table, stream_table
from lanewise.streaming.summary import traffic_summary
from tests import building
from tests.building import NAN, box, make_detection, frame
from tests.comparing import assert_same_rows


def test_motion_handles_frame_gaps_and_null_centres(spark):
    frames = [
        frame(0, [box(100, 10)]),
        *[frame(90_000, [box(130, 25)])] * 2,
        frame(90_001, [box(0, 40, x_min=None)]),
        frame(90_002, [box(200, 55), box(205, 55)]),
        frame(1, [box(400, 10)], video_id="another"),
    ]
    detections_df = detections_from_frames(
        building.table(spark, "nested_frames", frames)
    )
    assert_same_rows(
        detections_df.select("frame_id", "x_delta", "x_velocity", "y_delta"),
        [(0, 0, 0, 0), (1, 0, 0, 0), (90_000, 30, 1, 15), (90_001, None, None, 15)]
        + [(90_002, 0, 0, 15), (90_002, 5, 5 / 30, 0)],
    )


def test_untracked_boxes_form_one_track_unless_dropped_by_nan_as_null(spark):
    frames = [
        frame(n, [box(10 * n, track_id=track_id) for track_id in (1.0, NAN, None)])
        for n in range(2)
    ]
    boxes_df = flatten_frames(building.table(spark, "nested_frames", frames))
    tracked_rows = [(1, 0), (1, 0.4)]
    assert_same_rows(
        with_motion(boxes_df, divisor=25).select("track_id", "x_velocity"),
        [*tracked_rows, (NAN, 0), (NAN, 0.4)],
    )
    assert_same_rows(
        with_motion(boxes_df, divisor=25, nan_as_null=True).select(
            "track_id", "x_velocity"
        ),
        tracked_rows,
    )


def test_summary_computes_vehicle_counts_frame_counts_and_scores(spark):
    rows = [
        make_detection(63, track_id=1.0, x_velocity=-1.0),
        make_detection(64, track_id=NAN, x_velocity=-3.0),
        make_detection(64, track_id=NAN, x_velocity=None),
        make_detection(127, track_id=None, x_velocity=-2.0),
        *(
            make_detection(0, class_name="bus", x_velocity=velocity)
            for velocity in (0.1, 0.2, -0.3)
        ),
        make_detection(0, period="11:00_12:00"),
    ]
    summary_df = summarise_traffic(building.table(spark, "detections", rows))
    assert_same_rows(
        summary_df.drop("date", "camera", "period", "avg_y_velocity"),
        [("car", 2, -2.0, 3, 2 / 3, -1.0), ("bus", 1, 0.0, 1, 1.0, None)],
    )


def test_streaming_summary_matches_batch_summary(spark, awkward_dir, tmp_path):
    detections_df = read_table(spark, awkward_dir, "detections")
    for remainder in 0, 1:
        detections_df.filter(f"frame_id % 2 = {remainder}").write.mode(
            "append"
        ).parquet(f"{tmp_path}/detections.parquet")
        cumulative_df = traffic_summary(
            stream_table(spark, str(tmp_path), "detections"), f"{tmp_path}/state"
        )
    assert_same_rows(cumulative_df, summarise_traffic(detections_df.distinct()))
