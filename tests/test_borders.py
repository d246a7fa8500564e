"""Boundary tests that compare query output on small inputs with hand-computed results."""

import datetime

import pytest

from lanewise.functions.naming import format_folder_date
from lanewise.queries.catalogue import all_queries
from tests import building
from tests.building import (
    DATE,
    INF,
    NAN,
    NOON,
    TEN,
    VIDEO_ID,
    make_detection,
    recording,
    summary,
)
from tests.comparing import assert_same_rows

LATER = NOON + datetime.timedelta(hours=1)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares selected columns with expected rows."""

    def check_query(
        query_name: str, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for table_name, rows in tables.items():
            building.add_file(tmp_path, table_name, rows)
        assert_same_rows(
            all_queries()[query_name](spark, str(tmp_path)).select(*columns.split()),
            expected,
        )

    return check_query


def make_track(track_id: float, *points: tuple, **overrides) -> list[dict]:
    """Build the detections for one track from (frame_id, x) or (frame_id, x, y) points."""
    return [
        make_detection(*point, track_id=float(track_id), **overrides)
        for point in points
    ]


def make_attempt(
    run_id: int,
    step="presence",
    number=1,
    code=0,
    stdout=None,
    stderr=None,
    ds="2026-03-02",
) -> dict:
    run_fields = {
        "run_id": run_id,
        "ds": ds,
        "step": step,
        "attempt": number,
        "started_at": NOON,
    }
    return {**run_fields, "return_code": code, "stdout": stdout, "stderr": stderr}


def make_march_date(day: int) -> datetime.date:
    """Return the given day of March 2026. March 2 is a Monday; days below 1 fall in February."""
    return datetime.date(2026, 3, 1) + datetime.timedelta(day - 1)


def make_daily_summary(day: int, vehicle_count: int = 5, **overrides) -> dict:
    return summary(
        date=format_folder_date(make_march_date(day)),
        vehicle_count=vehicle_count,
        **overrides,
    )


def test_step_fails_only_on_case_sensitive_stderr_keywords_or_bad_return_code(check):
    logs = [
        make_attempt(1, stdout="ERROR", stderr="error, exception"),
        *[make_attempt(2, stderr="NoERRORs")] * 2,
        *(
            make_attempt(3, number=1, code=1),
            make_attempt(3, number=2, code=None),
            make_attempt(3, number=3),
        ),
        *(
            make_attempt(4, number=1),
            make_attempt(4, number=2, code=-9, stderr="Exception"),
        ),
    ]
    expected = [
        (1, 1, 0, "success", None),
        (2, 1, 1, "failed", "error_text"),
        (3, 3, 2, "recovered", "lost"),
        (4, 2, 1, "failed", "return_code"),
    ]
    check(
        "step_outcomes",
        "run_id attempts failed_attempts status cause",
        expected,
        step_logs=logs,
    )


def test_gate_parses_row_count_from_digits_preceding_keyword(check):
    logs = [
        make_attempt(1, stdout="12 345 lignes"),
        make_attempt(2, stdout="0 lignes", stderr="7 lignes"),
        make_attempt(
            3, stdout="7lignes, 8\N{NO-BREAK SPACE}lignes", stderr="9\n\tLIGNES"
        ),
        make_attempt(4, stdout=f"{2**63} lignes"),
        make_attempt(5, stdout=f"{2**63 - 1} lignes", ds="2026-02-30"),
        *(
            make_attempt(6, stdout="5 lignes"),
            make_attempt(6, number=2, stdout="5 lignes", stderr="Exception"),
        ),
        make_attempt(7),
        make_attempt(8, "validate", stdout="5 lignes"),
    ]
    validate_step = "validate_schema"
    skip_step = "skip_validation"
    expected = [
        (1, DATE, 345, "stdout", validate_step),
        (2, DATE, 0, "stdout", skip_step),
        (3, DATE, 9, "stderr", validate_step),
        (4, DATE, None, "stdout", skip_step),
        (5, None, 2**63 - 1, "stdout", validate_step),
        (6, DATE, None, "failed", skip_step),
        (7, DATE, 0, "none", skip_step),
    ]
    check(
        "gate_from_logs",
        "run_id date row_count source next_step",
        expected,
        step_logs=logs,
    )


def test_p95_of_twenty_batches_is_nineteenth_value(check):
    lines = [
        f"batch frame={n} detect_s={n}.0 decode_s=5.5 rss_mb={n}.5"
        for n in range(1, 21)
    ]
    malformed_lines = [
        f" {lines[0]}",
        f"{lines[0]}\r",
        "batch frame=1 detect_s=99 decode_s=1.0 rss_mb=1.0",
    ]
    logs = [
        make_attempt(1, "preprocess", code=1, stderr="\n".join(lines + malformed_lines))
    ] * 2
    columns = "batch_count mean_detect_s p95_detect_s max_rss_mb frames_per_second"
    check("detector_timing", columns, [(20, 10.5, 19.0, 20.5, 1.0)], step_logs=logs)


def test_tracks_are_stitched_within_six_frames_and_twenty_pixels_per_frame(check):
    rows = (
        make_track(5, (0, 0))
        + make_track(2, (6, 120))
        + make_track(3, (7, 132, 116))
        + make_track(4, (14, 132, 116))
    )
    rows += make_track(6, (15, 152.5, 116)) + make_track(7, (15, 152.5, 116))
    expected = [(5, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (6, 6, 1), (7, 7, 1)]
    check("stitch_tracks", "track_id object_id track_count", expected, detections=rows)


def test_smoothing_resets_only_when_gap_exceeds_thirty_frames(check):
    rows = make_track(1, (0, 100), (30, 130), (30, 150), (31, 150), (62, 300))
    expected = [(0, 100, 100), (30, 140, 110), (31, 150, 120), (62, 300, 300)]
    check("smooth_tracks", "frame_id x x_smooth", expected, detections=rows)


def test_point_on_crossing_line_counts_as_right_side(check):
    rows = make_track(1, (0, 239), (30, 240), (31, 239), (32, 240)) + make_track(
        2, (0, 239), (31, 241)
    )
    rows += (
        make_track(3, (0, 241), (1, 240), (2, 250))
        + make_track(4, (29, 0), (30, 400))
        + make_track(5, (40, 0), (41, 400))
    )
    expected = [
        (1, "right", 30, 1, None),
        (4, "right", 30, 2, 0),
        (5, "right", 41, 3, 11),
        (1, "left", 31, 1, None),
    ]
    check(
        "line_crossings",
        "track_id direction frame_id crossing_no headway_frames",
        expected,
        detections=rows,
    )


def test_stop_requires_thirty_frames_of_steps_within_five_frames_and_one_pixel(check):
    rows = make_track(1, *((5 * n, 100 + n) for n in range(7))) + make_track(
        2, *((n, 100) for n in range(30))
    )
    rows += make_track(3, *((6 * n, 100) for n in range(7))) + make_track(
        4, *((5 * n, 100 + 1.25 * n) for n in range(7))
    )
    check(
        "stopped_vehicles",
        "track_id start_frame end_frame seconds x",
        [(1, 0, 30, 1.0, 100)],
        detections=rows,
    )


def test_crowding_episode_requires_five_tracks_and_ten_frames_and_splits_on_gap_over_thirty(
    check,
):
    tracks_per_frame = {0: 5, 30: 6, 31: 6, 45: 4, 62: 5, 72: 5, 200: 5, 209: 5}
    rows = [
        make_detection(frame_id, track_id=track_id)
        for frame_id, count in tracks_per_frame.items()
        for track_id in (*map(float, range(count)), NAN)
    ]
    columns = "start_frame end_frame crowded_frames peak_load peak_frame track_count"
    check(
        "crowding_episodes",
        columns,
        [(0, 31, 3, 6, 30, 6), (62, 72, 2, 5, 62, 5)],
        detections=rows * 2,
    )


def test_close_encounter_requires_three_frames_under_thirty_pixels(check):
    rows = make_track(1, *((n, 100) for n in (0, 5, 9, 10)))
    rows += make_track(
        2, (0, 129.5), (5, 103, 104), (9, 129), (10, 118, 124)
    ) + make_track(3, (0, 71), (9, 71), (10, 70))
    columns = "track_a track_b close_frames first_frame last_frame min_distance"
    check("close_encounters", columns, [(1, 2, 3, 0, 9, 5.0)], detections=rows)


def test_track_is_wrong_way_when_exactly_four_of_five_tracks_oppose_it(check):
    x_shifts_by_y = {
        60: [200] * 4 + [-200, -199.5],
        59.5: [200] * 3 + [-200],
        180: [200] * 7 + [-200] * 2,
    }
    movements = [
        (y, shift) for y, lane_shifts in x_shifts_by_y.items() for shift in lane_shifts
    ]
    rows = [
        row
        for track_id, (y, shift) in enumerate(movements)
        for row in make_track(track_id, (0, 240, y), (9, 240 + shift, y))
    ]
    columns = "track_id lane direction x_shift lane_tracks opposing_tracks"
    check("wrong_way_tracks", columns, [(4, 1, "left", -200, 5, 4)], detections=rows)


def test_zones_include_lower_bound_and_clamp_out_of_range_points(check):
    rows = make_track(1, (0, 159.5, 160), (3, 320, 500)) + make_track(
        2, (0, -10, 319), (8, 480, 320)
    )
    rows += make_track(3, (0, 160, 0), (1, 160, 0)) + make_track(4, (0, 0), (0, 400))
    expected = [(3, 8, 2, 2 / 3, 5.5), (1, 1, 1, 1 / 3, 1.0)]
    check(
        "origin_destination",
        "origin destination track_count share median_frames",
        expected,
        detections=rows,
    )


def test_heatmap_includes_both_edges_and_ignores_untracked_speeds(check):
    rows = make_track(1, (0, 480, 0), x_velocity=3.0, y_velocity=-4.0) + make_track(
        NAN, (0, 450, 29.5), x_velocity=50.0
    )
    rows += make_track(
        2, (0, 30, 30), (1, 480.5, 0), (2, 0, -0.5), x_velocity=INF
    ) + make_track(3, (0, 0, 0), camera=None)
    expected = [(15, 0, 2, 2 / 3, 1, 5.0), (1, 1, 1, 1 / 3, 1, None)]
    check(
        "occupancy_heatmap",
        "cell_x cell_y box_count share track_count mean_speed",
        expected,
        detections=rows,
    )


def test_frame_class_uses_highest_confidence_with_nan_ranked_last(check):
    predictions = [
        (0, "car", 0.1),
        (0, "bus", NAN),
        (1, None, 0.9),
        (500, "van", 0.5),
        (500, "car", 0.5),
    ]
    predictions += [(501, "van", NAN), (501, "bus", None)]
    rows = [
        make_detection(frame_id, class_name=name, confiance=confidence)
        for frame_id, name, confidence in predictions
    ]
    expected = [("car", "car", 1, 0.5), ("car", "bus", 1, 0.5)]
    check(
        "class_switches",
        "from_class to_class step_count share",
        expected,
        detections=rows,
    )


def test_confidence_threshold_is_inclusive(check):
    track_confidences = [
        (1.0, 0.0),
        (1.0, 0.5),
        (2.0, 0.625),
        (NAN, 1.0),
        (3.0, 1.5),
        (3.0, NAN),
    ]
    rows = [
        make_detection(track_id=track_id, confiance=confidence)
        for track_id, confidence in track_confidences
    ]
    expected = [
        (0.25, 3, 0.75, 2),
        (0.5, 3, 0.75, 2),
        (0.625, 2, 0.5, 1),
        (0.75, 1, 0.25, 0),
        (0.875, 1, 0.25, 0),
    ]
    check(
        "confidence_sweep",
        "threshold box_count box_share track_count",
        expected,
        detections=rows,
    )


def test_drift_baseline_excludes_current_day(check):
    classes_by_date = {"a": ["car", "bus"], "b": ["car", "car"], "c": ["van"] * 4}
    rows = [
        make_detection(date=date, class_name=name)
        for date, names in classes_by_date.items()
        for name in (*names, None)
    ]
    expected = [
        ("a", "bus", 0.5, 2 / 3),
        ("b", "car", 1.0, 5 / 6),
        ("c", "van", 1.0, 1.0),
        (DATE, "car", 1.0, None),
    ]
    check(
        "class_mix_drift",
        "date top_class top_share drift",
        expected,
        detections=[*rows, make_detection(camera="lone")],
    )


def test_track_summary_ignores_boxes_with_missing_coordinates(check):
    rows = make_track(1, (0, 0, 0), (4000, 30, 40)) + make_track(
        1, (4001, 30, -10), (4001, 30, 10), class_name="bus"
    )
    rows += make_track(1, (5000, 0), x_min=NAN) + make_track(2, (7, 0), class_name=None)
    columns = "track_id last_frame frames_seen longest_gap x_shift y_shift path_length class_name"
    expected = [(1, 4001, 3, 4000, 30, 0, 90, "bus"), (2, 7, 1, 0, 0, 0, 0, None)]
    check("track_summaries", columns, expected, detections=rows)


def test_speeds_use_recording_fps_or_default_to_thirty(check):
    points = (0, 0), (30, 60), (31, 70), (62, 400)
    tables = {
        "detections": make_track(1, *points) + make_track(1, *points, period=TEN),
        "recordings": [recording(fps=31.0), recording(period=TEN, fps=0.0)],
    }
    expected = [(31, 2, 70.0, 310), (30, 2, 2100 / 31, 300)]
    check("clock_speeds", "fps step_count mean_speed max_speed", expected, **tables)


def test_minute_flow_buckets_by_1800_frames_and_includes_empty_minutes(check):
    rows = (
        make_track(1, (3599, 0), (3600, 0))
        + make_track(2, (10_800, 0))
        + make_track(NAN, (0, 0))
    )
    expected = [
        (1, 1, 1, 1, 1),
        (2, 1, 0, 1, 1),
        *((minute, 0, 0, 1, 1) for minute in (3, 4, 5)),
        (6, 1, 1, 1, 2),
    ]
    check(
        "minute_flow",
        "minute active_tracks new_tracks new_last_5 total_tracks",
        expected,
        detections=rows,
    )


def test_column_profile_distinguishes_null_nan_and_infinity(spark, tmp_path):
    building.add_file(
        tmp_path,
        "detections",
        [make_detection(x_delta=x) for x in (None, NAN, NAN, INF, 0.0, -0.0, 6.0)],
    )
    profile_df = all_queries()["column_profile"](spark, str(tmp_path)).filter(
        "column_name = 'x_delta'"
    )
    assert_same_rows(profile_df, [(DATE, "x_delta", "double", 1, 2, 3, 2, 0, 6, 2)])


def test_empty_string_and_infinity_are_not_missing_values(check):
    rows = [
        make_detection(0, class_name="", x_delta=INF),
        *[make_detection(1, camera=None, track_id=NAN, x_min=None)] * 2,
    ]
    expected = [(1, ["x_min", "track_id", "camera"])] * 2
    check(
        "rows_with_missing_values",
        "frame_id missing_columns",
        expected,
        detections=rows,
    )


def test_video_id_requires_exactly_four_parts(check):
    rows = [
        make_detection(video_id=video_id)
        for video_id in (VIDEO_ID, VIDEO_ID, "___", f"gate_{VIDEO_ID}")
    ]
    rows.append(make_detection(video_id=VIDEO_ID, period=None))
    expected = [
        (2, "camera1", "ok"),
        (1, "", "mismatch"),
        (1, None, "malformed"),
        (1, "camera1", "mismatch"),
    ]
    check("video_id_audit", "row_count id_camera verdict", expected, detections=rows)


def test_weekly_rollup_aggregates_latest_rows_from_monday_to_sunday(spark, tmp_path):
    rows = [
        make_daily_summary(1, 1),
        make_daily_summary(2, 99),
        make_daily_summary(2, 10, timestamp=LATER, avg_x_velocity=-2.5),
        make_daily_summary(8, 20),
        summary(date="30-02-2026"),
    ]
    building.add_file(tmp_path, "summary_history", rows)
    totals_df = all_queries()["traffic_rollup"](spark, str(tmp_path)).filter(
        "level IN ('week', 'total')"
    )
    expected = [
        (make_march_date(-5), 1, 1, 0.02, 0.5),
        (make_march_date(2), 30, 2, 0.3, 1.5),
        (None, 31, 3, 31 / 150, 3.5 / 3),
    ]
    assert_same_rows(totals_df.drop("level", "camera", "class_name"), expected)


def test_congestion_ranks_by_magnitude_then_vehicle_count_then_camera(check):
    scores = [("a", 5.0, 1), ("c", 5.0, 2), ("b", -5.0, 2), ("d", -9.0, 1)]
    scores += [("e", INF, 1), ("f", 99.0, 1), (None, 99.0, 1)]
    rows = [
        make_daily_summary(2, vehicle_count, camera=camera, congestion_score=score)
        for camera, score, vehicle_count in scores
    ]
    rows.append(
        make_daily_summary(2, camera="f", congestion_score=None, timestamp=LATER)
    )
    expected = [(1, "d", -9, 4), (2, "b", -5, 4), (3, "c", 5, 4)]
    check(
        "congestion_ranking",
        "place camera congestion_score camera_count",
        expected,
        summary_history=rows,
    )


def test_weekly_trend_looks_back_seven_calendar_days_across_months(check):
    expected = [
        (make_march_date(-3), 10, None, None, 10.0, 1),
        (make_march_date(3), 0, None, None, 5.0, 2),
        (make_march_date(4), 15, 10, 0.5, 7.5, 2),
        (make_march_date(10), 30, 0, None, 22.5, 2),
    ]
    columns = "day vehicle_count week_before change_ratio mean_7_days days_present"
    check(
        "weekly_trend",
        columns,
        expected,
        summary_history=[
            make_daily_summary(-3, 10),
            make_daily_summary(3, 0),
            make_daily_summary(4, 15),
            make_daily_summary(10, 30),
        ],
    )


def test_outages_include_gaps_at_both_ends_of_date_range(check):
    tables = {
        "summary_history": [
            make_daily_summary(-1, camera="unlisted"),
            make_daily_summary(1),
            make_daily_summary(3),
            make_daily_summary(5, camera=None),
        ],
        "cameras": building.cameras("camera1", "silent"),
    }
    expected = [
        ("camera1", make_march_date(-1), 2, False),
        ("camera1", make_march_date(2), 1, False),
        ("camera1", make_march_date(4), 2, True),
        ("silent", make_march_date(-1), 7, True),
    ]
    check("camera_outages", "camera first_day day_count ongoing", expected, **tables)


def test_anomaly_requires_eight_samples_and_score_of_five(check):
    weekday_counts = list(
        zip((2, 3, 4, 5, 6, 9, 10, 11), (15, 6, 10, 10, 10, 10, 10, 10))
    )
    rows = (
        [make_daily_summary(*sample) for sample in weekday_counts]
        + [make_daily_summary(*sample, camera="few") for sample in weekday_counts[:7]]
        + [make_daily_summary(7, 500)]
    )
    check(
        "traffic_anomalies",
        "camera date usual spread score",
        [("camera1", DATE, 10, 1, 5)],
        summary_history=rows,
    )
