"""Final streaming results match batch SQL over the full input, regardless of arrival order or interruptions."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lanewise.plans.box_sources import tracker_box_source
from lanewise.queries.catalogue import all_statements
from lanewise.sources.datasets import read_table, stream_table
from lanewise.sources.tables import PartitionedTable
from lanewise.streaming import announcements, frames, summary
from lanewise.streaming.layout import FRAMES_PER_HOUR, TRACKS_PER_RANGE
from tests import building
from tests.building import (
    NINE,
    TEN,
    box,
    make_detection,
    frame,
    message,
    make_raw_box,
    make_raw_frame,
)
from tests.comparing import assert_matches_sql, assert_same_rows, list_data_files
from tests.failures import stopping_at

# Map each query name to its streaming job and input tables.
STREAMS = {
    "tail_manifest_topics": (announcements.tail_topics, ["manifest_log", "cameras"]),
    "stream_manifest_intake": (
        announcements.take_in_manifest,
        ["manifest_log", "cameras"],
    ),
    "stream_processing_delay": (
        announcements.processing_delay,
        ["manifest_log", "nested_frames", "cameras"],
    ),
    "stream_track_motion": (frames.track_motion, ["nested_frames"]),
    "stream_track_visits": (frames.track_visits, ["nested_frames"]),
    "stream_tracking_health": (frames.tracking_health, ["nested_frames"]),
    "stream_traffic_summary": (summary.traffic_summary, ["detections"]),
}


def delete_last_checkpoint_commit(state_dir: Path) -> None:
    """Delete the last commit to simulate a crash after a micro-batch writes its output, forcing a replay."""
    commits_dir = state_dir / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_late_frame_merges_two_visits_despite_interrupted_batch(spark, tmp_path):
    def add_frames(*frame_ids):
        building.add_file(
            tmp_path,
            "nested_frames",
            [building.frame(n, [building.box()]) for n in frame_ids],
        )

    def run_stream():
        visits_df = frames.track_visits(
            stream_table(spark, str(tmp_path), "nested_frames"), str(tmp_path / "state")
        )
        return visits_df.select("first_frame", "last_frame", "frames_seen")

    add_frames(0, 60, 91)
    assert_same_rows(run_stream(), [(0, 0, 1), (60, 60, 1), (91, 91, 1)])
    add_frames(30, 60)
    with stopping_at(PartitionedTable, "replace_partitions", after=True, error=OSError):
        run_stream()
    assert_same_rows(run_stream(), [(0, 60, 3), (91, 91, 1)])


def test_late_frame_updates_next_box_delta_across_multi_hour_gap(spark, tmp_path):
    def run_batch(*hours):
        building.add_file(
            tmp_path,
            "nested_frames",
            [frame(n * FRAMES_PER_HOUR, [box(n * n)]) for n in hours],
        )
        motion_df = frames.track_motion(
            stream_table(spark, str(tmp_path), "nested_frames"), str(tmp_path / "state")
        )
        return motion_df.select(F.col("hour").cast("int"), "x_delta")

    run_batch(0, 2, 9, 12, 20)
    with stopping_at(PartitionedTable, "upsert", error=OSError):
        run_batch(5)
    assert_same_rows(
        run_batch(30),
        [(0, 0), (2, 4), (5, 21), (9, 56), (12, 63), (20, 256), (30, 500)],
    )


@pytest.mark.parametrize(
    "name", ["stream_track_motion", "stream_track_visits", "stream_traffic_summary"]
)
def test_new_frame_io_is_independent_of_other_cameras_and_earlier_hours(
    spark, tmp_path, monkeypatch, name
):
    job, [table_name] = STREAMS[name]
    state_dir = tmp_path / "state"
    original_read_around = PartitionedTable.read_around
    rows_read = []
    offsets = count()

    def read_around_spy(*args):
        df = original_read_around(*args)
        rows_read.append(df.count())
        return df

    def run_batch(*camera_hours) -> tuple[int, int]:
        """Run a batch with one box per (camera, hour) and return the counts of state rows read and files written."""
        offset = next(offsets)
        rows = [
            make_detection(
                hour * FRAMES_PER_HOUR + offset,
                camera=camera,
                track_id=float(hour * TRACKS_PER_RANGE),
            )
            for camera, hour in camera_hours
        ]
        building.add_file(
            tmp_path, table_name, [{**row, "detections": [row]} for row in rows]
        )
        files_before = set(state_dir.glob("*/date=*/**/part-*"))
        reads_before = len(rows_read)
        job(
            stream_table(spark, str(tmp_path), table_name), str(state_dir), buckets=1000
        )
        return sum(rows_read[reads_before:]), len(
            set(state_dir.glob("*/date=*/**/part-*")) - files_before
        )

    monkeypatch.setattr(PartitionedTable, "read_around", read_around_spy)
    run_batch(("camera1", 9))
    baseline_io = run_batch(("camera1", 9))
    run_batch(
        *((f"camera{number}", hour) for number in range(2, 6) for hour in range(10))
    )
    assert run_batch(("camera2", 9)) == baseline_io
    assert min(baseline_io) > 0


def test_completed_video_is_not_reprocessed(spark, tmp_path, lake, cameras, classes):
    raw_frames = [
        make_raw_frame(n, make_raw_box(100 + 3 * n), period=period)
        for n in range(2)
        for period in (NINE, TEN)
    ]
    source = tracker_box_source(
        building.table(spark, "tracker_frames", raw_frames), classes
    )

    def publish_and_run(*messages, start):
        building.add_file(
            tmp_path, "manifest_log", building.log_records(*messages, start=start)
        )
        announcements.preprocess_on_arrival(
            lake, stream_table(spark, str(tmp_path), "manifest_log"), cameras, source
        )

    publish_and_run(message(), start=0)
    [first_file] = list_data_files(lake.detections.path)
    delete_last_checkpoint_commit(Path(lake.path("streams", "preprocess")))
    publish_and_run(message(video_path="/moved.mp4"), message(period=TEN), start=1)
    assert first_file in list_data_files(lake.detections.path)
    stored_df = lake.detections.read().select("period", "class_name", "x_delta")
    assert_same_rows(
        stored_df,
        [(period, "car", delta) for period in (NINE, TEN) for delta in (0, 3)],
    )


def test_large_detection_batch_scales_task_count_instead_of_task_size(
    spark, tmp_path, monkeypatch
):
    for number in [*range(20), 0]:
        building.add_file(
            tmp_path,
            "detections",
            [make_detection(n, camera=f"camera{number}") for n in range(250)],
        )
    monkeypatch.setattr(summary, "BYTES_PER_TASK", 8192, raising=False)
    state_dir = tmp_path / "state"
    conf_before = spark.conf.getAll
    result_df = summary.traffic_summary(
        stream_table(spark, str(tmp_path), "detections"), str(state_dir), buckets=1
    )
    assert spark.conf.getAll == conf_before
    assert_matches_sql(
        result_df, all_statements()["stream_traffic_summary"], str(tmp_path)
    )
    for step in "batch", "seen":
        rows_per_task = [
            pq.read_metadata(file).num_rows
            for file in list_data_files(state_dir / step)
        ]
        assert max(rows_per_task) < sum(rows_per_task) / 5
